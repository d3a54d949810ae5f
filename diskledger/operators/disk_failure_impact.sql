WITH links AS (SELECT DISTINCT file_id, disk_id, size_needed FROM file_placements JOIN files USING (file_id)),
elsewhere AS (
    SELECT l.disk_id, l.file_id, l.size_needed, count(o.disk_id) AS others, min(o.disk_id) AS other
    FROM links l LEFT JOIN links o ON o.file_id = l.file_id AND o.disk_id <> l.disk_id
    GROUP BY ALL
),
following AS (
    SELECT disk_id, other, row_number() OVER (PARTITION BY disk_id ORDER BY sum(size_needed) DESC, other) AS place
    FROM elsewhere WHERE others = 1 GROUP BY disk_id, other
)
SELECT d.disk_id,
    count(*) FILTER (others = 0 AND e.file_id IS NOT NULL) AS files_lost,
    coalesce(sum(size_needed) FILTER (others = 0), 0)::BIGINT AS bytes_lost,
    count(*) FILTER (others = 1) AS files_exposed,
    coalesce(sum(size_needed) FILTER (others = 1), 0)::BIGINT AS bytes_exposed,
    any_value(n.other) AS next_disk_id
FROM disks d LEFT JOIN elsewhere e USING (disk_id)
LEFT JOIN following n ON n.disk_id = d.disk_id AND n.place = 1
GROUP BY d.disk_id
