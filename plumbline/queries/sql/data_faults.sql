-- uses: file_sections, categorized_elements, base_points, model_levels, level_elevation_findings
SELECT project_id, section, 'null_file_name' AS reason FROM file_sections WHERE file_name IS NULL
UNION ALL
SELECT project_id, section, 'null_family_name' FROM categorized_elements WHERE family_name IS NULL
UNION ALL
SELECT project_id, section, 'bad_coordinate' FROM base_points WHERE malformed
UNION ALL
SELECT project_id, section, 'bad_elevation' FROM model_levels WHERE malformed
UNION ALL
SELECT project_id, section, 'bad_level_name'
FROM level_elevation_findings
WHERE verdict = 'unreadable'
