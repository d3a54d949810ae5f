-- Files and bytes per number of stored copies.
SELECT replicas, CAST(COUNT(*) AS BIGINT) AS files, CAST(SUM(size_needed) AS BIGINT) AS total_bytes
FROM (SELECT f.file_id, f.size_needed,
             CAST((SELECT COUNT(*) FROM file_placements p WHERE p.file_id = f.file_id) AS BIGINT) AS replicas
      FROM files f) x
GROUP BY replicas
