-- uses: project_sections, coordinate_findings
SELECT
    project_id, section,
    count(file_id) AS base_point_rows,
    count(*) FILTER (flagged) AS errors_coordinates
FROM project_sections LEFT JOIN coordinate_findings USING (project_id, section)
GROUP BY ALL
