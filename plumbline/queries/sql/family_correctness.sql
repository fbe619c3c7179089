-- uses: project_sections, scorable_families
SELECT
    project_id, section,
    count(DISTINCT family_key) FILTER (counts_as = 'correct') AS correct_keys,
    count(DISTINCT family_key) FILTER (counts_as <> 'ignored') AS scored_keys,
    printf('%.2f', correct_keys / greatest(scored_keys, 1))::DOUBLE AS correct_family
FROM project_sections LEFT JOIN scorable_families USING (project_id, section)
GROUP BY project_id, section
