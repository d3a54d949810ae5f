WITH asked AS (SELECT DISTINCT seq, id, persistent FROM user_requests WHERE action = 'delete'),
gone AS (SELECT id, min(seq) AS seq FROM asked WHERE persistent IS DISTINCT FROM false GROUP BY id)
SELECT a.seq, a.id,
       (SELECT count(*) FROM users u WHERE u.id = a.id AND (g.seq IS NULL OR a.seq <= g.seq)) AS affected_rows
FROM asked a LEFT JOIN gone g ON g.id = a.id
