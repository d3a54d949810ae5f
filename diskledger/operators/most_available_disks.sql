-- The five disks fitting the most files, ties by speed then id.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY files_possible DESC, speed DESC, disk_id) AS INTEGER) AS rank,
       disk_id, speed, files_possible
FROM (SELECT d.disk_id, d.speed,
             CAST((SELECT COUNT(*) FROM files f WHERE f.size_needed <= d.free_space) AS BIGINT) AS files_possible
      FROM disks d) x
ORDER BY files_possible DESC, speed DESC, disk_id
LIMIT 5
