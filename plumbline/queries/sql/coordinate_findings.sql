-- uses: base_points
WITH counted AS (
    SELECT *, count(*) FILTER (section = 'РФ') OVER (PARTITION BY project_id) AS datum_rows
    FROM base_points
)
SELECT
    * EXCLUDE (malformed),
    datum_rows = 1 AND NOT EXISTS (
        SELECT 1
        FROM base_points d
        WHERE d.project_id = p.project_id AND d.section = 'РФ'
            AND d.north = p.north AND d.east = p.east AND d.height = p.height AND d.angle = p.angle
    ) AS flagged
FROM counted p
