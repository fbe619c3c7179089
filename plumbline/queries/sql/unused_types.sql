-- uses: file_sections
SELECT
    project_id, t.file_id, t.type_id,
    min(family_name) AS family_name,
    (
        SELECT count(*) FROM type_values v WHERE v.file_id = t.file_id AND v.type_id = t.type_id
    ) AS value_rows
FROM element_types t
JOIN file_sections s ON s.file_id = t.file_id
ANTI JOIN element_instances e ON e.file_id = t.file_id AND e.type_id = t.type_id
GROUP BY project_id, t.file_id, t.type_id
