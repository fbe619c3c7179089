-- uses: categorized_elements
WITH retired AS (
    SELECT
        project_id, file_id, family_name, family_id, family_version_id,
        count(DISTINCT element_id) AS element_count
    FROM categorized_elements
    SEMI JOIN (FROM family_catalog WHERE status IN ('Устарело', 'Архив', 'Запрещено'))
        USING (family_name, family_id, family_version_id)
    GROUP BY ALL
)
SELECT r.*, t.family_version_id AS target_version_id, t.version_number AS target_version_number
FROM retired r
LEFT JOIN family_catalog t
    ON t.family_id = r.family_id AND t.status = 'Разрешено'
        AND t.family_version_id <> r.family_version_id
QUALIFY row_number() OVER (
    PARTITION BY r.file_id, r.family_name, r.family_id, r.family_version_id
    ORDER BY t.version_number DESC NULLS LAST, t.family_version_id DESC
) = 1
