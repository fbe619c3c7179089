-- uses: active_projects, rejected_projects, weekly_scorecard
SELECT
    project_id, section,
    CASE
        WHEN project_id NOT IN (SELECT project_id FROM active_projects) THEN 'inactive'
        WHEN project_id IN (SELECT project_id FROM rejected_projects) THEN 'rejected'
        WHEN section IS NULL THEN 'no_files'
        ELSE 'published'
    END AS outcome,
    COLUMNS('^errors_'), correct_family
FROM projects LEFT JOIN weekly_scorecard USING (project_id)
