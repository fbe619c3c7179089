-- uses: file_sections, parameter_registry
WITH definitions AS (
    SELECT project_id, d.* FROM parameter_defs d JOIN file_sections USING (file_id)
),
settled AS (
    SELECT project_id, parameter_id, min(parameter_name) AS project_wide_name
    FROM definitions LEFT JOIN parameter_registry USING (guid)
    WHERE coalesce(from_shared, 0) = 0 AND guid = '0' AND coalesce(name, '0') = '0'
        OR from_shared = 1 AND parameter_id > 5 AND guid IS DISTINCT FROM '0'
    GROUP BY ALL
)
SELECT DISTINCT project_id, file_id, parameter_id, parameter_name, project_wide_name
FROM definitions JOIN settled USING (project_id, parameter_id)
WHERE parameter_name <> project_wide_name
