-- uses: parameter_origins
SELECT
    project_id, parameter_id,
    min(file_id) AS file_id,
    min(parameter_name) AS parameter_name,
    min(from_shared) AS from_shared,
    min(guid) AS guid,
    arg_min(
        origin, list_position(['registered_shared', 'foreign_shared', 'project', 'system'], origin)
    ) AS origin
FROM parameter_origins
WHERE parameter_origins.origin <> 'unknown'
GROUP BY project_id, parameter_id
