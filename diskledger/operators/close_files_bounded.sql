WITH links AS (SELECT DISTINCT file_id, disk_id FROM file_placements),
shared AS (
  SELECT a.file_id, count(b.file_id) AS others
  FROM links a LEFT JOIN links b ON a.disk_id = b.disk_id AND a.file_id <> b.file_id
  GROUP BY 1
),
per_file AS (
  SELECT f.file_id,
         (SELECT count(*) FROM links l WHERE l.file_id = f.file_id) AS disks,
         coalesce(s.others, (SELECT count(*) - 1 FROM files)) AS candidates
  FROM files f LEFT JOIN shared s USING (file_id)
)
SELECT disks, count(*) AS files, sum(candidates)::BIGINT AS candidates,
       (sum(sum(candidates)) OVER (ORDER BY disks))::BIGINT AS candidates_up_to
FROM per_file GROUP BY disks
