-- Disks holding a file that is also stored on another disk.
WITH spread AS (
    SELECT file_id, MIN(disk_id) AS lowest, MAX(disk_id) AS highest
    FROM file_placements
    GROUP BY file_id
)
SELECT placed.disk_id
FROM file_placements AS placed
JOIN spread ON spread.file_id = placed.file_id AND spread.lowest < spread.highest
GROUP BY placed.disk_id
