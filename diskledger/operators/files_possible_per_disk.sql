-- Files whose size is at most each disk's free space, counted one at a time.
SELECT d.disk_id, d.speed,
       CAST((SELECT COUNT(*) FROM files f WHERE f.size_needed <= d.free_space) AS BIGINT) AS files_possible
FROM disks d
