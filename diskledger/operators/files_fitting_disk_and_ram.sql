-- For every disk, the five lowest file ids fitting both free space and attached RAM.
WITH ram AS (
  SELECT d.disk_id, d.free_space, COALESCE(SUM(r.ram_size), 0) AS total_ram
  FROM disks d
  LEFT JOIN ram_attachments a ON a.disk_id = d.disk_id
  LEFT JOIN rams r ON r.ram_id = a.ram_id
  GROUP BY d.disk_id, d.free_space)
SELECT disk_id, CAST(rank AS INTEGER) AS rank, file_id
FROM (SELECT ram.disk_id, f.file_id,
             ROW_NUMBER() OVER (PARTITION BY ram.disk_id ORDER BY f.file_id) AS rank
      FROM ram JOIN files f ON f.size_needed <= LEAST(ram.free_space, ram.total_ram)) x
WHERE rank <= 5
