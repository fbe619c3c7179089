-- uses: coordinate_errors, level_errors, view_errors, link_errors, parameter_errors
-- uses: family_correctness, data_faults
WITH faults AS (
    SELECT
        project_id, section,
        count(*) FILTER (reason = 'bad_coordinate') AS bad_coordinate,
        count(*) FILTER (reason = 'bad_elevation') AS bad_elevation,
        count(*) FILTER (reason = 'bad_level_name') AS bad_level_name,
        count(*) FILTER (reason = 'null_family_name') AS null_family_name,
        count(*) FILTER (reason = 'null_file_name') AS null_file_name
    FROM coordinate_errors LEFT JOIN data_faults USING (project_id, section)
    GROUP BY ALL
)
SELECT
    project_id, section, base_point_rows, errors_coordinates, bad_coordinate,
    unknown_names, wrong_elevations, errors_levels, duplicate_groups, bad_elevation, bad_level_name,
    missing_files AS missing_view_files,
    cropped_files AS cropped_view_files,
    v.duplicate_files AS duplicate_view_files,
    errors_navisworks, files_with_links, errors_ws_links,
    nonstandard_files, errors_checking_parameters, p.duplicate_files AS duplicate_name_files,
    correct_keys, scored_keys, null_family_name, null_file_name
FROM coordinate_errors
JOIN level_errors USING (project_id, section)
JOIN view_errors v USING (project_id, section)
JOIN link_errors USING (project_id, section)
JOIN parameter_errors p USING (project_id, section)
JOIN family_correctness USING (project_id, section)
JOIN faults USING (project_id, section)
