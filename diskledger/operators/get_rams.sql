-- RAM modules looked up by every distinct ram id named in attach requests.
SELECT k.ram_id, r.ram_id IS NOT NULL AS found, r.ram_size, r.company
FROM (SELECT DISTINCT ram_id FROM attach_requests WHERE ram_id IS NOT NULL) k
LEFT JOIN rams r ON r.ram_id = k.ram_id
