-- One row per request and integer value beyond signed 32 bits.
SELECT 'file_requests' AS log, seq, 'file_id' AS column_name, file_id AS value FROM file_requests WHERE file_id NOT BETWEEN -2147483648 AND 2147483647
UNION
SELECT 'file_requests' AS log, seq, 'size_needed' AS column_name, size_needed AS value FROM file_requests WHERE size_needed NOT BETWEEN -2147483648 AND 2147483647
UNION
SELECT 'disk_requests' AS log, seq, 'disk_id' AS column_name, disk_id AS value FROM disk_requests WHERE disk_id NOT BETWEEN -2147483648 AND 2147483647
UNION
SELECT 'disk_requests' AS log, seq, 'speed' AS column_name, speed AS value FROM disk_requests WHERE speed NOT BETWEEN -2147483648 AND 2147483647
UNION
SELECT 'disk_requests' AS log, seq, 'free_space' AS column_name, free_space AS value FROM disk_requests WHERE free_space NOT BETWEEN -2147483648 AND 2147483647
UNION
SELECT 'disk_requests' AS log, seq, 'cost_per_byte' AS column_name, cost_per_byte AS value FROM disk_requests WHERE cost_per_byte NOT BETWEEN -2147483648 AND 2147483647
UNION
SELECT 'ram_requests' AS log, seq, 'ram_id' AS column_name, ram_id AS value FROM ram_requests WHERE ram_id NOT BETWEEN -2147483648 AND 2147483647
UNION
SELECT 'ram_requests' AS log, seq, 'ram_size' AS column_name, ram_size AS value FROM ram_requests WHERE ram_size NOT BETWEEN -2147483648 AND 2147483647
UNION
SELECT 'pair_requests' AS log, seq, 'disk.disk_id' AS column_name, disk.disk_id AS value FROM pair_requests WHERE disk.disk_id NOT BETWEEN -2147483648 AND 2147483647
UNION
SELECT 'pair_requests' AS log, seq, 'disk.speed' AS column_name, disk.speed AS value FROM pair_requests WHERE disk.speed NOT BETWEEN -2147483648 AND 2147483647
UNION
SELECT 'pair_requests' AS log, seq, 'disk.free_space' AS column_name, disk.free_space AS value FROM pair_requests WHERE disk.free_space NOT BETWEEN -2147483648 AND 2147483647
UNION
SELECT 'pair_requests' AS log, seq, 'disk.cost_per_byte' AS column_name, disk.cost_per_byte AS value FROM pair_requests WHERE disk.cost_per_byte NOT BETWEEN -2147483648 AND 2147483647
UNION
SELECT 'pair_requests' AS log, seq, 'file.file_id' AS column_name, file.file_id AS value FROM pair_requests WHERE file.file_id NOT BETWEEN -2147483648 AND 2147483647
UNION
SELECT 'pair_requests' AS log, seq, 'file.size_needed' AS column_name, file.size_needed AS value FROM pair_requests WHERE file.size_needed NOT BETWEEN -2147483648 AND 2147483647
UNION
SELECT 'placement_requests' AS log, seq, 'file_id' AS column_name, file_id AS value FROM placement_requests WHERE file_id NOT BETWEEN -2147483648 AND 2147483647
UNION
SELECT 'placement_requests' AS log, seq, 'disk_id' AS column_name, disk_id AS value FROM placement_requests WHERE disk_id NOT BETWEEN -2147483648 AND 2147483647
UNION
SELECT 'placement_requests' AS log, seq, 'size' AS column_name, size AS value FROM placement_requests WHERE size NOT BETWEEN -2147483648 AND 2147483647
UNION
SELECT 'attach_requests' AS log, seq, 'ram_id' AS column_name, ram_id AS value FROM attach_requests WHERE ram_id NOT BETWEEN -2147483648 AND 2147483647
UNION
SELECT 'attach_requests' AS log, seq, 'disk_id' AS column_name, disk_id AS value FROM attach_requests WHERE disk_id NOT BETWEEN -2147483648 AND 2147483647
UNION
SELECT 'delete_requests' AS log, seq, 'entity_id' AS column_name, entity_id AS value FROM delete_requests WHERE entity_id NOT BETWEEN -2147483648 AND 2147483647
UNION
SELECT 'delete_requests' AS log, seq, 'size' AS column_name, size AS value FROM delete_requests WHERE size NOT BETWEEN -2147483648 AND 2147483647
