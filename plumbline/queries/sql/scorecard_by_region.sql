-- uses: scorecard_totals, project_assignments
WITH regions AS (
    SELECT DISTINCT project_id, region
    FROM projects JOIN project_assignments USING (project_name)
    WHERE region IS NOT NULL
)
SELECT
    region, section,
    count(*) AS project_count,
    sum(total_errors)::BIGINT AS total_errors,
    avg(correct_family) AS mean_correct_family
FROM scorecard_totals LEFT JOIN regions USING (project_id)
GROUP BY ALL
