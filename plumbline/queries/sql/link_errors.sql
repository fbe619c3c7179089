-- uses: project_sections, link_findings
SELECT
    project_id, section,
    count(DISTINCT file_id) AS files_with_links,
    count(DISTINCT file_id) FILTER (flagged) AS errors_ws_links
FROM project_sections LEFT JOIN link_findings USING (project_id, section)
GROUP BY ALL
