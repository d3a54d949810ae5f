WITH chosen AS (
  SELECT d.disk_id, d.free_space,
         (SELECT coalesce(sum(r.ram_size), 0) FROM ram_attachments a JOIN rams r USING (ram_id)
          WHERE a.disk_id = d.disk_id) AS ram
  FROM disks d WHERE d.disk_id IN (SELECT disk_id FROM disk_requests)
),
ranked AS (
  SELECT disk_id, 'disk' AS fits, row_number() OVER (PARTITION BY disk_id ORDER BY file_id DESC) AS rank, file_id
  FROM chosen JOIN files ON size_needed <= free_space
  UNION ALL
  SELECT disk_id, 'disk_and_ram', row_number() OVER (PARTITION BY disk_id ORDER BY file_id), file_id
  FROM chosen JOIN files ON size_needed <= least(free_space, ram)
)
SELECT * FROM ranked WHERE rank <= 5
