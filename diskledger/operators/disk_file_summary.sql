-- Bytes occupied and file count per disk, 0 for an empty disk.
SELECT d.disk_id,
       CAST(COALESCE(SUM(f.size_needed), 0) AS BIGINT) AS size_occupied,
       CAST(COUNT(f.file_id) AS BIGINT) AS num_of_files
FROM disks d
LEFT JOIN file_placements p ON p.disk_id = d.disk_id
LEFT JOIN files f ON f.file_id = p.file_id
GROUP BY d.disk_id
