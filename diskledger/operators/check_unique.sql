-- Keys requested by more than one request, or already stored.
WITH keys AS (
    SELECT DISTINCT 'file_requests' AS log, 'file_id' AS key_column, seq, file_id AS key_value FROM file_requests
    UNION ALL SELECT DISTINCT 'disk_requests', 'disk_id', seq, disk_id FROM disk_requests
    UNION ALL SELECT DISTINCT 'ram_requests', 'ram_id', seq, ram_id FROM ram_requests
    UNION ALL SELECT DISTINCT 'pair_requests', 'disk.disk_id', seq, disk.disk_id FROM pair_requests
    UNION ALL SELECT DISTINCT 'pair_requests', 'file.file_id', seq, file.file_id FROM pair_requests
),
stored AS (
    SELECT 'files' AS t, file_id AS id FROM files
    UNION SELECT 'disks', disk_id FROM disks
    UNION SELECT 'rams', ram_id FROM rams
),
counted AS (
    SELECT log, key_column, key_value, COUNT(DISTINCT seq) AS requests
    FROM keys WHERE key_value IS NOT NULL GROUP BY ALL
)
SELECT c.log, c.key_column, c.key_value, c.requests,
       EXISTS (SELECT 1 FROM stored s
               WHERE s.id = c.key_value
                 AND s.t = CASE WHEN c.key_column LIKE '%file_id' THEN 'files'
                                WHEN c.key_column LIKE '%disk_id' THEN 'disks' ELSE 'rams' END) AS stored
FROM counted c
WHERE c.requests > 1
   OR EXISTS (SELECT 1 FROM stored s
              WHERE s.id = c.key_value
                AND s.t = CASE WHEN c.key_column LIKE '%file_id' THEN 'files'
                               WHEN c.key_column LIKE '%disk_id' THEN 'disks' ELSE 'rams' END)
