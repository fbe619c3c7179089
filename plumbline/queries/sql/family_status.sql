-- uses: element_lookups
SELECT
    project_id, section, file_id, element_id, family_name, family_id, family_version_id,
    is_scorable,
    concat(family_name, '_', family_id, '_', family_version_id) AS family_key,
    status
FROM element_lookups
