-- uses: file_sections
SELECT
    project_id, section, e.file_id, element_id, type_name, family_name, family_id,
    family_version_id, e.category_id, category_name,
    coalesce(
        upload = 1 AND reassigned_category = 'Модель' AND category_type = 'Model'
            AND parent_id IS NULL,
        false
    ) AS is_model,
    coalesce(
        is_model AND section NOT IN ('РФ', 'КФ')
            AND family_name NOT IN ('Связанная модель Revit', 'Растровое изображение'),
        false
    ) AS is_scorable
FROM element_instances e
JOIN file_sections s ON s.file_id = e.file_id
LEFT JOIN element_types t ON t.file_id = e.file_id AND t.type_id = e.type_id
LEFT JOIN file_families f ON f.file_id = e.file_id AND f.local_family_id = e.local_family_id
LEFT JOIN categories c ON c.category_id = e.category_id
WHERE e.type_id <> -1
