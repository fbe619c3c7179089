-- uses: file_sections, parameter_registry, parameter_usage
WITH matched AS (
    SELECT
        s.project_id, d.file_id, d.parameter_id, d.parameter_name,
        coalesce(d.from_shared, 0) AS from_shared,
        d.guid,
        coalesce(u.value_rows, 0) AS value_rows,
        coalesce(r.name <> '0', false) AS registered
    FROM parameter_defs d
    JOIN file_sections s ON s.file_id = d.file_id
    LEFT JOIN parameter_registry r ON r.guid = d.guid
    LEFT JOIN parameter_usage u ON u.project_id = s.project_id AND u.parameter_id = d.parameter_id
)
SELECT
    * EXCLUDE (registered),
    CASE
        WHEN value_rows = 0 THEN 'unknown'
        WHEN from_shared = 0 AND guid = '0' AND NOT registered
            THEN if(parameter_id > 5, 'project', 'system')
        WHEN from_shared = 1 AND parameter_id > 5 AND guid IS DISTINCT FROM '0'
            THEN if(registered, 'registered_shared', 'foreign_shared')
        ELSE 'unknown'
    END AS origin
FROM matched
