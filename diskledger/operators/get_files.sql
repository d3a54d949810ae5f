-- Files looked up by every distinct file id named in placement requests.
SELECT k.file_id, f.file_id IS NOT NULL AS found, f.file_type, f.size_needed
FROM (SELECT DISTINCT file_id FROM placement_requests WHERE file_id IS NOT NULL) k
LEFT JOIN files f ON f.file_id = k.file_id
