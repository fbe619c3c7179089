-- uses: coordinate_errors, level_errors, view_errors, link_errors, parameter_errors
-- uses: family_correctness, rejected_projects
SELECT
    TIMESTAMP '2024-04-15' AS datetime, project_id, section, errors_coordinates, errors_levels,
    errors_navisworks, errors_ws_links, errors_checking_parameters, correct_family
FROM coordinate_errors
JOIN level_errors USING (project_id, section)
JOIN view_errors USING (project_id, section)
JOIN link_errors USING (project_id, section)
JOIN parameter_errors USING (project_id, section)
JOIN family_correctness USING (project_id, section)
WHERE project_id NOT IN (SELECT project_id FROM rejected_projects)
