-- Files stored on no disk.
SELECT f.file_id, f.file_type, f.size_needed
FROM files f
WHERE NOT EXISTS (SELECT 1 FROM file_placements p WHERE p.file_id = f.file_id)
