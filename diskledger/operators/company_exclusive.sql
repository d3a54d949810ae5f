-- Whether every RAM module attached to a disk comes from the disk's maker.
SELECT d.disk_id,
       NOT EXISTS (SELECT 1 FROM ram_attachments a JOIN rams r ON r.ram_id = a.ram_id
                   WHERE a.disk_id = d.disk_id AND r.company <> d.manufacturing_company) AS is_exclusive
FROM disks d
