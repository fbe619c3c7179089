-- uses: scorecard_totals
SELECT
    section,
    row_number() OVER (
        PARTITION BY section ORDER BY total_errors DESC, correct_family, project_id
    )::INTEGER AS place,
    project_id, project_name, total_errors, correct_family
FROM scorecard_totals JOIN projects USING (project_id)
QUALIFY place <= 10
