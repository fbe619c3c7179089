-- uses: view_findings
SELECT
    project_id, section,
    count(DISTINCT file_id) FILTER (verdict = 'missing') AS missing_files,
    count(DISTINCT file_id) FILTER (verdict = 'cropped') AS cropped_files,
    count(DISTINCT file_id) FILTER (verdict = 'duplicate') AS duplicate_files,
    missing_files + cropped_files + duplicate_files AS errors_navisworks
FROM view_findings
GROUP BY project_id, section
