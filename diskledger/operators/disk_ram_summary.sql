-- Attached RAM per disk, 0 when none.
SELECT d.disk_id, CAST(COALESCE(SUM(r.ram_size), 0) AS BIGINT) AS entire_disk_ram
FROM disks d
LEFT JOIN ram_attachments a ON a.disk_id = d.disk_id
LEFT JOIN rams r ON r.ram_id = a.ram_id
GROUP BY d.disk_id
