-- uses: parameter_origins
SELECT
    project_id, file_id, parameter_name,
    count(*) AS parameter_count,
    string_agg(
        origin, ', '
        ORDER BY list_position(['registered_shared', 'foreign_shared', 'project', 'system'], origin)
    ) AS origins,
    bool_or(origin <> 'system') AS actionable
FROM parameter_origins
WHERE origin <> 'unknown'
GROUP BY ALL
HAVING count(*) > 1
