-- Storage cost per file type over every replica, exact.
SELECT t.file_type,
       CAST(COALESCE((SELECT SUM(CAST(f.size_needed AS HUGEINT) * d.cost_per_byte)
                      FROM files f
                      JOIN file_placements p ON p.file_id = f.file_id
                      JOIN disks d ON d.disk_id = p.disk_id
                      WHERE f.file_type = t.file_type), 0) AS DECIMAL(38,0)) AS total_cost
FROM (SELECT DISTINCT file_type FROM files) t
