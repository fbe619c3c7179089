-- uses: categorized_elements
WITH used AS (
    SELECT project_id, family_name, count(DISTINCT (file_id, element_id)) AS element_count
    FROM categorized_elements
    WHERE family_name IS NOT NULL
    GROUP BY ALL
)
SELECT c.*, c.family_name <> '' AND o.family_name IS NOT NULL AS is_suffix_copy
FROM used c
LEFT JOIN used o ON o.project_id = c.project_id AND o.family_name = left(c.family_name, -1)
