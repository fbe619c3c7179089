-- uses: base_points
WITH located AS (FROM base_points WHERE COLUMNS(['north', 'east', 'height', 'angle']) IS NOT NULL),
totals AS (SELECT project_id, count(DISTINCT file_id) AS located_files FROM located GROUP BY ALL)
SELECT
    project_id, north, east, height, angle,
    count(DISTINCT file_id) AS agreeing_files,
    located_files,
    bool_or(section = 'РФ') AS datum_agrees
FROM located JOIN totals USING (project_id)
GROUP BY project_id, north, east, height, angle, located_files
QUALIFY row_number() OVER (
    PARTITION BY project_id ORDER BY agreeing_files DESC, north, east, height, angle
) = 1
