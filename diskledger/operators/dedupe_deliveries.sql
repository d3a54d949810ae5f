-- Per log: rows, distinct requests, repeats, and requests earlier than some request of lower seq.
WITH logs AS (
    SELECT 'file_requests' AS log, seq, requested_at FROM file_requests
    UNION ALL SELECT 'disk_requests', seq, requested_at FROM disk_requests
    UNION ALL SELECT 'ram_requests', seq, requested_at FROM ram_requests
    UNION ALL SELECT 'pair_requests', seq, requested_at FROM pair_requests
    UNION ALL SELECT 'placement_requests', seq, requested_at FROM placement_requests
    UNION ALL SELECT 'attach_requests', seq, requested_at FROM attach_requests
    UNION ALL SELECT 'delete_requests', seq, requested_at FROM delete_requests
),
req AS (SELECT DISTINCT log, seq, requested_at FROM logs),
ranked AS (
    SELECT log, seq, requested_at,
           MAX(requested_at) OVER (PARTITION BY log ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_max
    FROM req
)
SELECT l.log, l.rows, r.requests, l.rows - r.requests AS repeated_rows, r.late_requests
FROM (SELECT log, COUNT(*) AS rows FROM logs GROUP BY log) l
JOIN (SELECT log, COUNT(*) AS requests, COUNT(*) FILTER (WHERE requested_at < before_max) AS late_requests
      FROM ranked GROUP BY log) r USING (log)
