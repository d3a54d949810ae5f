-- Link and unlink requests naming a file, disk or RAM module that is not stored.
SELECT DISTINCT 'placement_requests' AS log, seq, 'file' AS parent, file_id AS missing_id
FROM placement_requests WHERE file_id IS NOT NULL AND file_id NOT IN (SELECT file_id FROM files)
UNION
SELECT DISTINCT 'placement_requests', seq, 'disk', disk_id
FROM placement_requests WHERE disk_id IS NOT NULL AND disk_id NOT IN (SELECT disk_id FROM disks)
UNION
SELECT DISTINCT 'attach_requests', seq, 'ram', ram_id
FROM attach_requests WHERE ram_id IS NOT NULL AND ram_id NOT IN (SELECT ram_id FROM rams)
UNION
SELECT DISTINCT 'attach_requests', seq, 'disk', disk_id
FROM attach_requests WHERE disk_id IS NOT NULL AND disk_id NOT IN (SELECT disk_id FROM disks)
