-- For every disk, the five highest file ids whose size fits its free space.
SELECT disk_id, CAST(rank AS INTEGER) AS rank, file_id
FROM (SELECT d.disk_id, f.file_id,
             ROW_NUMBER() OVER (PARTITION BY d.disk_id ORDER BY f.file_id DESC) AS rank
      FROM disks d JOIN files f ON f.size_needed <= d.free_space) x
WHERE rank <= 5
