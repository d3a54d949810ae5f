-- Average file size, total RAM and exclusivity for disks named in attach requests.
WITH k AS (SELECT DISTINCT disk_id FROM attach_requests WHERE disk_id IS NOT NULL)
SELECT k.disk_id,
       d.disk_id IS NOT NULL AS found,
       CASE WHEN d.disk_id IS NULL THEN 0.0 ELSE
         COALESCE((SELECT CAST(SUM(f.size_needed) AS DOUBLE) / NULLIF(COUNT(*), 0)
                   FROM file_placements p JOIN files f ON f.file_id = p.file_id WHERE p.disk_id = k.disk_id), 0.0)
       END AS avg_file_size,
       CASE WHEN d.disk_id IS NULL THEN 0 ELSE
         CAST(COALESCE((SELECT SUM(r.ram_size) FROM ram_attachments a JOIN rams r ON r.ram_id = a.ram_id
                        WHERE a.disk_id = k.disk_id), 0) AS BIGINT)
       END AS total_ram,
       CASE WHEN d.disk_id IS NULL THEN FALSE ELSE
         NOT EXISTS (SELECT 1 FROM ram_attachments a JOIN rams r ON r.ram_id = a.ram_id
                     WHERE a.disk_id = k.disk_id AND r.company <> d.manufacturing_company)
       END AS is_exclusive
FROM k LEFT JOIN disks d ON d.disk_id = k.disk_id
