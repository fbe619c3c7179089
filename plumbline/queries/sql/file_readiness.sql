-- uses: file_sections, findings_export, rejected_projects
WITH files AS (
    SELECT *, project_id IN (SELECT project_id FROM rejected_projects) AS project_rejected
    FROM file_sections
)
SELECT
    project_id, section, file_id,
    count(*) FILTER (problem = 'coordinates') AS coordinate_issues,
    count(*) FILTER (problem LIKE 'level%') AS level_issues,
    count(*) FILTER (problem = 'view') AS view_issues,
    count(*) FILTER (problem = 'link') AS link_issues,
    count(*) FILTER (problem LIKE 'parameter%') AS parameter_issues,
    count(*) FILTER (problem = 'family') AS family_issues,
    project_rejected,
    count(problem) = 0 AND NOT project_rejected AS ready
FROM files LEFT JOIN findings_export USING (project_id, section, file_id)
GROUP BY project_id, section, file_id, project_rejected
