-- Number of files shared by every pair of disks that share any.
SELECT a.disk_id AS disk_a, b.disk_id AS disk_b, CAST(COUNT(DISTINCT a.file_id) AS BIGINT) AS shared_files
FROM file_placements a
JOIN file_placements b ON a.file_id = b.file_id AND a.disk_id < b.disk_id
GROUP BY a.disk_id, b.disk_id
