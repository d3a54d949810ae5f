-- Dry run of the delete log: per entity, requests, distinct keys and stored rows matched.
WITH req AS (SELECT DISTINCT seq, entity, entity_id FROM delete_requests WHERE entity_id IS NOT NULL),
entities AS (SELECT * FROM (VALUES ('file'), ('disk'), ('ram')) t(entity))
SELECT e.entity,
       (SELECT COUNT(*) FROM req r WHERE r.entity = e.entity) AS requests,
       (SELECT COUNT(DISTINCT entity_id) FROM req r WHERE r.entity = e.entity) AS distinct_keys,
       CASE e.entity
           WHEN 'file' THEN (SELECT COUNT(*) FROM files WHERE file_id IN (SELECT entity_id FROM req WHERE entity = 'file'))
           WHEN 'disk' THEN (SELECT COUNT(*) FROM disks WHERE disk_id IN (SELECT entity_id FROM req WHERE entity = 'disk'))
           ELSE (SELECT COUNT(*) FROM rams WHERE ram_id IN (SELECT entity_id FROM req WHERE entity = 'ram'))
       END AS matched_rows
FROM entities e
