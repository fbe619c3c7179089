-- uses: view_findings
SELECT project_id, section, file_id, count(view_name) AS view_rows, min(verdict) AS verdict
FROM view_findings
GROUP BY ALL
