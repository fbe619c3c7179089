WITH verdicts (check_name, failed) AS (
    SELECT 'file_project', NOT EXISTS (FROM projects p WHERE p.project_id = f.project_id)
    FROM model_files f
    UNION ALL
    SELECT 'element_file', NOT EXISTS (FROM model_files f WHERE f.file_id = e.file_id)
    FROM element_instances e
    UNION ALL
    SELECT 'element_category', NOT EXISTS (FROM categories c WHERE c.category_id = e.category_id)
    FROM element_instances e
    UNION ALL
    SELECT 'element_type', e.type_id <> -1 AND NOT EXISTS (
        FROM element_types t WHERE t.file_id = e.file_id AND t.type_id = e.type_id
    )
    FROM element_instances e
    UNION ALL
    SELECT 'value_element', NOT EXISTS (
        FROM element_instances e WHERE e.file_id = v.file_id AND e.element_id = v.element_id
    )
    FROM instance_values v
    UNION ALL
    SELECT 'value_definition', NOT EXISTS (
        FROM parameter_defs d WHERE d.file_id = v.file_id AND d.parameter_id = v.parameter_id
    )
    FROM instance_values v
    UNION ALL
    SELECT 'element_key', count(*) OVER (PARTITION BY file_id, element_id) > 1
    FROM element_instances
    UNION ALL
    SELECT 'type_key', count(*) OVER (PARTITION BY file_id, type_id) > 1 FROM element_types
    UNION ALL
    SELECT 'family_key', count(*) OVER (PARTITION BY file_id, local_family_id) > 1
    FROM file_families
    UNION ALL
    SELECT 'definition_key', count(*) OVER (PARTITION BY file_id, parameter_id) > 1
    FROM parameter_defs
),
checks AS (
    SELECT unnest([
        'file_project', 'element_file', 'element_category', 'element_type', 'value_element',
        'value_definition', 'element_key', 'type_key', 'family_key', 'definition_key'
    ]) AS check_name
)
SELECT c.check_name, count(v.check_name) AS rows_checked, count(*) FILTER (failed) AS rows_failed
FROM checks c LEFT JOIN verdicts v ON v.check_name = c.check_name
GROUP BY ALL
