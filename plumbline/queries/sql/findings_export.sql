-- uses: file_sections, coordinate_findings, level_name_findings, level_duplicate_findings
-- uses: level_elevation_findings, view_findings, link_findings, parameter_dictionary
-- uses: duplicate_parameters, family_status
SELECT project_id, section, file_id, problem, element_id, subject
FROM (
    SELECT file_id, 'coordinates' AS problem, element_id, NULL::VARCHAR AS subject
    FROM coordinate_findings WHERE flagged
    UNION
    SELECT file_id, 'level_name', element_id, level_name FROM level_name_findings WHERE flagged
    UNION
    SELECT file_id, 'level_duplicate', element_id, level_name FROM level_duplicate_findings
    UNION
    SELECT file_id, 'level_elevation', element_id, level_name
    FROM level_elevation_findings WHERE verdict IS NOT NULL
    UNION
    SELECT file_id, 'view', element_id, verdict FROM view_findings WHERE verdict IS NOT NULL
    UNION
    SELECT file_id, 'link', element_id, workset FROM link_findings WHERE flagged
    UNION
    SELECT file_id, 'parameter_origin', NULL, parameter_name
    FROM parameter_dictionary WHERE origin IN ('project', 'foreign_shared')
    UNION
    SELECT file_id, 'parameter_duplicate', NULL, parameter_name
    FROM duplicate_parameters WHERE actionable
    UNION
    SELECT file_id, 'family', element_id, family_key
    FROM family_status
    WHERE is_scorable AND status NOT IN ('approved', 'system', 'excluded', 'in_place')
)
JOIN file_sections USING (file_id)
