-- Mean stored size of the files on each disk, 0.0 when empty.
SELECT d.disk_id,
       COALESCE(CAST(SUM(f.size_needed) AS DOUBLE) / NULLIF(COUNT(f.file_id), 0), 0.0) AS avg_file_size
FROM disks d
LEFT JOIN file_placements p ON p.disk_id = d.disk_id
LEFT JOIN files f ON f.file_id = p.file_id
GROUP BY d.disk_id
