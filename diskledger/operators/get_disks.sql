-- Disks looked up by every distinct disk id named in placement requests.
SELECT k.disk_id, d.disk_id IS NOT NULL AS found, d.manufacturing_company, d.speed, d.free_space, d.cost_per_byte
FROM (SELECT DISTINCT disk_id FROM placement_requests WHERE disk_id IS NOT NULL) k
LEFT JOIN disks d ON d.disk_id = k.disk_id
