-- uses: file_sections, findings_export, rejected_projects, weekly_scorecard
WITH files AS (SELECT project_id, section, count(*) AS file_count FROM file_sections GROUP BY ALL),
found AS (SELECT project_id, section, count(*) AS findings FROM findings_export GROUP BY ALL),
rejected AS (
    SELECT project_id, string_agg(reason, ', ' ORDER BY reason) AS rejected_for
    FROM rejected_projects
    GROUP BY ALL
)
SELECT
    project_id, section, file_count, coalesce(findings, 0) AS finding_count, rejected_for,
    COLUMNS('^errors_'), correct_family
FROM files
JOIN projects USING (project_id)
LEFT JOIN found USING (project_id, section)
LEFT JOIN rejected USING (project_id)
LEFT JOIN weekly_scorecard USING (project_id, section)
WHERE project_name = 'Квартал Раюнбэ-0'
