-- Per file type: files, bytes, placed files, replicas and bytes across copies.
SELECT f.file_type,
       CAST(COUNT(*) AS BIGINT) AS files,
       CAST(SUM(f.size_needed) AS BIGINT) AS total_bytes,
       CAST(SUM(CASE WHEN r.n > 0 THEN 1 ELSE 0 END) AS BIGINT) AS placed_files,
       CAST(SUM(r.n) AS BIGINT) AS replicas,
       CAST(SUM(r.n * f.size_needed) AS BIGINT) AS stored_bytes
FROM files f
JOIN (SELECT f2.file_id, (SELECT COUNT(*) FROM file_placements p WHERE p.file_id = f2.file_id) AS n
      FROM files f2) r ON r.file_id = f.file_id
GROUP BY f.file_type
