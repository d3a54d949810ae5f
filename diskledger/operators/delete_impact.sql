-- Per delete request naming a stored entity, the links its cascade would remove.
WITH req AS (SELECT DISTINCT seq, entity, entity_id FROM delete_requests)
SELECT seq, entity, entity_id,
       CASE entity
           WHEN 'file' THEN (SELECT COUNT(*) FROM file_placements p WHERE p.file_id = r.entity_id)
           WHEN 'disk' THEN (SELECT COUNT(*) FROM file_placements p WHERE p.disk_id = r.entity_id)
           ELSE 0 END AS placements,
       CASE entity
           WHEN 'ram' THEN (SELECT COUNT(*) FROM ram_attachments a WHERE a.ram_id = r.entity_id)
           WHEN 'disk' THEN (SELECT COUNT(*) FROM ram_attachments a WHERE a.disk_id = r.entity_id)
           ELSE 0 END AS attachments
FROM req r
WHERE (entity = 'file' AND entity_id IN (SELECT file_id FROM files))
   OR (entity = 'disk' AND entity_id IN (SELECT disk_id FROM disks))
   OR (entity = 'ram' AND entity_id IN (SELECT ram_id FROM rams))
