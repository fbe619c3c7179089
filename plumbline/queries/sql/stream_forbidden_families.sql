-- uses: categorized_elements
SELECT DISTINCT project_id, section, file_id, e.family_name, e.family_id, e.family_version_id
FROM categorized_elements e
JOIN family_catalog c
    ON c.family_name = e.family_name
        AND c.family_id IS NOT DISTINCT FROM e.family_id
        AND c.family_version_id IS NOT DISTINCT FROM e.family_version_id
WHERE c.status = 'Запрещено'
