-- uses: categorized_elements, file_sections
WITH links AS (
    SELECT DISTINCT project_id, file_id, type_name AS link_name
    FROM categorized_elements
    WHERE category_name = 'Связанные файлы' AND type_name IS NOT NULL
)
SELECT l.*, count(t.file_id) AS match_count, max(t.file_id) AS target_file_id
FROM links l
LEFT JOIN file_sections t
    ON t.project_id = l.project_id AND t.file_name = l.link_name AND t.file_id <> l.file_id
GROUP BY ALL
