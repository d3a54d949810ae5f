-- One row per add request and value rule it breaks; a null passes.
SELECT 'file_requests' AS log, seq, 'file_id_positive' AS rule_name FROM file_requests WHERE NOT (file_id > 0)
UNION
SELECT 'file_requests' AS log, seq, 'size_needed_nonnegative' AS rule_name FROM file_requests WHERE NOT (size_needed >= 0)
UNION
SELECT 'disk_requests' AS log, seq, 'disk_id_positive' AS rule_name FROM disk_requests WHERE NOT (disk_id > 0)
UNION
SELECT 'disk_requests' AS log, seq, 'speed_positive' AS rule_name FROM disk_requests WHERE NOT (speed > 0)
UNION
SELECT 'disk_requests' AS log, seq, 'free_space_nonnegative' AS rule_name FROM disk_requests WHERE NOT (free_space >= 0)
UNION
SELECT 'disk_requests' AS log, seq, 'cost_per_byte_positive' AS rule_name FROM disk_requests WHERE NOT (cost_per_byte > 0)
UNION
SELECT 'ram_requests' AS log, seq, 'ram_id_positive' AS rule_name FROM ram_requests WHERE NOT (ram_id > 0)
UNION
SELECT 'ram_requests' AS log, seq, 'ram_size_positive' AS rule_name FROM ram_requests WHERE NOT (ram_size > 0)
UNION
SELECT 'pair_requests' AS log, seq, 'disk_id_positive' AS rule_name FROM pair_requests WHERE NOT (disk.disk_id > 0)
UNION
SELECT 'pair_requests' AS log, seq, 'speed_positive' AS rule_name FROM pair_requests WHERE NOT (disk.speed > 0)
UNION
SELECT 'pair_requests' AS log, seq, 'free_space_nonnegative' AS rule_name FROM pair_requests WHERE NOT (disk.free_space >= 0)
UNION
SELECT 'pair_requests' AS log, seq, 'cost_per_byte_positive' AS rule_name FROM pair_requests WHERE NOT (disk.cost_per_byte > 0)
UNION
SELECT 'pair_requests' AS log, seq, 'file_id_positive' AS rule_name FROM pair_requests WHERE NOT (file.file_id > 0)
UNION
SELECT 'pair_requests' AS log, seq, 'size_needed_nonnegative' AS rule_name FROM pair_requests WHERE NOT (file.size_needed >= 0)
