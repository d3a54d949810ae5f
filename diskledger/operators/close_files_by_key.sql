-- Close files for the file ids named in delete requests; unknown or unplaced ids
-- have every other catalog file close to them.
WITH links AS (SELECT DISTINCT file_id, disk_id FROM file_placements),
anchors AS (
  SELECT DISTINCT entity_id AS file_id FROM delete_requests WHERE entity = 'file' AND entity_id IS NOT NULL),
n AS (
  SELECT a.file_id, (SELECT COUNT(*) FROM links p WHERE p.file_id = a.file_id) AS n FROM anchors a),
shared AS (
  SELECT a.file_id, b.file_id AS close_file_id, COUNT(*) AS s
  FROM links a JOIN links b ON a.disk_id = b.disk_id AND a.file_id <> b.file_id
  WHERE a.file_id IN (SELECT file_id FROM anchors)
  GROUP BY a.file_id, b.file_id),
lowest AS (SELECT file_id FROM files ORDER BY file_id LIMIT 11),
pairs AS (
  SELECT s.file_id, s.close_file_id FROM shared s JOIN n ON n.file_id = s.file_id WHERE 2 * s.s >= n.n
  UNION ALL
  SELECT n.file_id, l.file_id FROM n JOIN lowest l ON l.file_id <> n.file_id WHERE n.n = 0)
SELECT file_id, CAST(rank AS INTEGER) AS rank, close_file_id
FROM (SELECT file_id, close_file_id,
             ROW_NUMBER() OVER (PARTITION BY file_id ORDER BY close_file_id) AS rank FROM pairs) x
WHERE rank <= 10
