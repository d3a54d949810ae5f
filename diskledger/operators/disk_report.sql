-- One combined health row per disk.
SELECT d.disk_id, d.manufacturing_company, d.free_space,
       CAST(COALESCE((SELECT SUM(f.size_needed) FROM file_placements p JOIN files f ON f.file_id = p.file_id
                      WHERE p.disk_id = d.disk_id), 0) AS BIGINT) AS size_occupied,
       CAST((SELECT COUNT(*) FROM file_placements p WHERE p.disk_id = d.disk_id) AS BIGINT) AS num_of_files,
       COALESCE((SELECT CAST(SUM(f.size_needed) AS DOUBLE) / NULLIF(COUNT(*), 0)
                 FROM file_placements p JOIN files f ON f.file_id = p.file_id WHERE p.disk_id = d.disk_id), 0.0)
         AS avg_file_size,
       CAST(COALESCE((SELECT SUM(r.ram_size) FROM ram_attachments a JOIN rams r ON r.ram_id = a.ram_id
                      WHERE a.disk_id = d.disk_id), 0) AS BIGINT) AS total_ram,
       NOT EXISTS (SELECT 1 FROM ram_attachments a JOIN rams r ON r.ram_id = a.ram_id
                   WHERE a.disk_id = d.disk_id AND r.company <> d.manufacturing_company) AS is_exclusive,
       EXISTS (SELECT 1 FROM file_placements p JOIN file_placements q ON q.file_id = p.file_id
               WHERE p.disk_id = d.disk_id AND q.disk_id <> d.disk_id) AS is_conflicting
FROM disks d
