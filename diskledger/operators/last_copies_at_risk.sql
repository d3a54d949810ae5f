WITH doomed AS (SELECT DISTINCT entity_id AS disk_id FROM delete_requests WHERE entity = 'disk'),
links AS (SELECT DISTINCT file_id, disk_id FROM file_placements)
SELECT f.file_id, f.file_type, f.size_needed, count(*) AS copies
FROM files f JOIN links l USING (file_id) LEFT JOIN doomed d ON d.disk_id = l.disk_id
GROUP BY ALL
HAVING count(d.disk_id) = count(*)
