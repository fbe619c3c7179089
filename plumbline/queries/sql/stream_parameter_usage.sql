-- uses: file_sections
SELECT
    project_id, parameter_id,
    count(*) AS value_rows,
    count(*) FILTER (
        value_int IS NULL AND value_str IS NULL AND value_double IS NULL AND display_str IS NULL
    ) AS blank_rows
FROM instance_values JOIN file_sections USING (file_id)
GROUP BY ALL
