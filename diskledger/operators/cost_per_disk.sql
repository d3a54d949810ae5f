-- Storage cost of each disk's contents at its cost per byte, exact.
SELECT d.disk_id,
       CAST(COALESCE(SUM(CAST(f.size_needed AS HUGEINT)), 0) * d.cost_per_byte AS DECIMAL(38,0)) AS storage_cost
FROM disks d
LEFT JOIN file_placements p ON p.disk_id = d.disk_id
LEFT JOIN files f ON f.file_id = p.file_id
GROUP BY d.disk_id, d.cost_per_byte
