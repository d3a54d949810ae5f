-- Status per file request: range, then nulls and rules, then the first valid request per new key wins.
WITH req AS (SELECT DISTINCT seq, file_id, file_type, size_needed FROM file_requests),
pre AS (
    SELECT *,
           CASE WHEN file_id NOT BETWEEN -2147483648 AND 2147483647
                  OR size_needed NOT BETWEEN -2147483648 AND 2147483647 THEN 'ERROR'
                WHEN file_id IS NULL OR file_type IS NULL OR size_needed IS NULL
                  OR file_id <= 0 OR size_needed < 0 THEN 'BAD_PARAMS' END AS pre
    FROM req
),
first_valid AS (SELECT file_id, MIN(seq) AS first_seq FROM pre WHERE pre IS NULL GROUP BY file_id)
SELECT p.seq, p.file_id,
       COALESCE(p.pre,
                CASE WHEN p.file_id IN (SELECT file_id FROM files) THEN 'ALREADY_EXISTS'
                     WHEN p.seq = f.first_seq THEN 'OK' ELSE 'ALREADY_EXISTS' END) AS status
FROM pre p LEFT JOIN first_valid f USING (file_id)
