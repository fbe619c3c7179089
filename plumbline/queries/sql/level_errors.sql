-- uses: project_sections, level_name_findings, level_elevation_findings, level_duplicate_findings
WITH unknown AS (
    SELECT project_id, section, count(*) AS n FROM level_name_findings WHERE flagged GROUP BY ALL
),
wrong AS (
    SELECT project_id, section, count(*) AS n
    FROM level_elevation_findings
    WHERE verdict <> 'unreadable'
    GROUP BY ALL
),
doubled AS (
    SELECT project_id, section, count(DISTINCT message) AS n
    FROM level_duplicate_findings
    GROUP BY ALL
)
SELECT
    project_id, section,
    coalesce(u.n, 0) AS unknown_names,
    coalesce(w.n, 0) AS wrong_elevations,
    coalesce(d.n, 0) AS duplicate_groups,
    unknown_names + wrong_elevations + duplicate_groups AS errors_levels
FROM project_sections
LEFT JOIN unknown u USING (project_id, section)
LEFT JOIN wrong w USING (project_id, section)
LEFT JOIN doubled d USING (project_id, section)
