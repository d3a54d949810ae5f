-- One row per request and required column that is null.
SELECT 'file_requests' AS log, seq, 'file_id' AS column_name FROM file_requests WHERE file_id IS NULL
UNION
SELECT 'file_requests' AS log, seq, 'file_type' AS column_name FROM file_requests WHERE file_type IS NULL
UNION
SELECT 'file_requests' AS log, seq, 'size_needed' AS column_name FROM file_requests WHERE size_needed IS NULL
UNION
SELECT 'disk_requests' AS log, seq, 'disk_id' AS column_name FROM disk_requests WHERE disk_id IS NULL
UNION
SELECT 'disk_requests' AS log, seq, 'manufacturing_company' AS column_name FROM disk_requests WHERE manufacturing_company IS NULL
UNION
SELECT 'disk_requests' AS log, seq, 'speed' AS column_name FROM disk_requests WHERE speed IS NULL
UNION
SELECT 'disk_requests' AS log, seq, 'free_space' AS column_name FROM disk_requests WHERE free_space IS NULL
UNION
SELECT 'disk_requests' AS log, seq, 'cost_per_byte' AS column_name FROM disk_requests WHERE cost_per_byte IS NULL
UNION
SELECT 'ram_requests' AS log, seq, 'ram_id' AS column_name FROM ram_requests WHERE ram_id IS NULL
UNION
SELECT 'ram_requests' AS log, seq, 'ram_size' AS column_name FROM ram_requests WHERE ram_size IS NULL
UNION
SELECT 'ram_requests' AS log, seq, 'company' AS column_name FROM ram_requests WHERE company IS NULL
UNION
SELECT 'pair_requests' AS log, seq, 'disk.disk_id' AS column_name FROM pair_requests WHERE disk.disk_id IS NULL
UNION
SELECT 'pair_requests' AS log, seq, 'disk.manufacturing_company' AS column_name FROM pair_requests WHERE disk.manufacturing_company IS NULL
UNION
SELECT 'pair_requests' AS log, seq, 'disk.speed' AS column_name FROM pair_requests WHERE disk.speed IS NULL
UNION
SELECT 'pair_requests' AS log, seq, 'disk.free_space' AS column_name FROM pair_requests WHERE disk.free_space IS NULL
UNION
SELECT 'pair_requests' AS log, seq, 'disk.cost_per_byte' AS column_name FROM pair_requests WHERE disk.cost_per_byte IS NULL
UNION
SELECT 'pair_requests' AS log, seq, 'file.file_id' AS column_name FROM pair_requests WHERE file.file_id IS NULL
UNION
SELECT 'pair_requests' AS log, seq, 'file.file_type' AS column_name FROM pair_requests WHERE file.file_type IS NULL
UNION
SELECT 'pair_requests' AS log, seq, 'file.size_needed' AS column_name FROM pair_requests WHERE file.size_needed IS NULL
UNION
SELECT 'placement_requests' AS log, seq, 'file_id' AS column_name FROM placement_requests WHERE file_id IS NULL
UNION
SELECT 'placement_requests' AS log, seq, 'disk_id' AS column_name FROM placement_requests WHERE disk_id IS NULL
UNION
SELECT 'placement_requests' AS log, seq, 'size' AS column_name FROM placement_requests WHERE size IS NULL AND action = 'place'
UNION
SELECT 'attach_requests' AS log, seq, 'ram_id' AS column_name FROM attach_requests WHERE ram_id IS NULL
UNION
SELECT 'attach_requests' AS log, seq, 'disk_id' AS column_name FROM attach_requests WHERE disk_id IS NULL
UNION
SELECT 'delete_requests' AS log, seq, 'entity_id' AS column_name FROM delete_requests WHERE entity_id IS NULL
