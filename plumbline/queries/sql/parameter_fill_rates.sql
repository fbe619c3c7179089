-- uses: categorized_elements, parameter_dictionary, element_values
WITH elements AS (
    SELECT DISTINCT project_id, section, file_id, element_id
    FROM categorized_elements
    WHERE is_scorable
),
filled AS (
    SELECT DISTINCT file_id, element_id, parameter_id
    FROM element_values
    WHERE replace(value, ' ', '') <> ''
)
SELECT
    e.project_id, e.section, d.parameter_id, d.parameter_name,
    count(*) AS element_count,
    count(f.file_id) AS filled_count,
    count(f.file_id) / count(*) AS fill_rate
FROM elements e
JOIN parameter_dictionary d ON d.project_id = e.project_id AND d.origin = 'registered_shared'
LEFT JOIN filled f
    ON f.file_id = e.file_id AND f.element_id = e.element_id AND f.parameter_id = d.parameter_id
GROUP BY ALL
