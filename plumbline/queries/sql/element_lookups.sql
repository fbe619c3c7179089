-- uses: categorized_elements, element_values, suffix_copies, system_families
WITH records AS (
    SELECT DISTINCT family_name, family_id, family_version_id, version_number, status
    FROM family_catalog
    WHERE family_name IS NOT NULL
),
looked_up AS (
    SELECT
        e.*,
        m.status AS catalog_status,
        e.family_name IN (
            SELECT family_name FROM records r WHERE r.status IS DISTINCT FROM 'Редактируется'
        ) AS released,
        (e.family_name IN (SELECT family_name FROM system_families)) IS TRUE AS built_in,
        (v.value = '1.00') IS TRUE AS in_place,
        c.is_suffix_copy,
        concat(e.family_id, '_', e.family_version_id) IN (
            SELECT concat(family_id, '_', family_version_id) FROM records
        ) AS known_ids,
        e.family_name IN (SELECT family_name FROM records) AS catalogued
    FROM categorized_elements e
    JOIN suffix_copies c ON c.project_id = e.project_id AND c.family_name = e.family_name
    LEFT JOIN records m
        ON m.family_name = e.family_name
            AND m.family_id IS NOT DISTINCT FROM e.family_id
            AND m.family_version_id IS NOT DISTINCT FROM e.family_version_id
    LEFT JOIN element_values v
        ON v.file_id = e.file_id AND v.element_id = e.element_id AND v.parameter_id = 5
)
SELECT
    *,
    CASE
        WHEN catalog_status = 'Разрешено' THEN 'approved'
        WHEN catalog_status = 'Устарело' THEN 'outdated'
        WHEN catalog_status = 'Архив' THEN 'archived'
        WHEN catalog_status = 'Запрещено' THEN 'forbidden'
        WHEN released THEN 'unregistered'
        WHEN built_in THEN 'system'
        WHEN in_place THEN 'in_place'
        WHEN is_suffix_copy THEN 'suffix_copy'
        WHEN known_ids THEN 'renamed'
        WHEN catalogued THEN 'excluded'
        ELSE 'unknown'
    END AS status
FROM looked_up
