-- uses: scorable_families, family_correctness, rejected_projects
WITH wrong AS (
    SELECT project_id, section, family_key FROM scorable_families WHERE counts_as = 'incorrect'
    EXCEPT
    SELECT project_id, section, family_key FROM scorable_families WHERE counts_as = 'correct'
)
SELECT
    family_key,
    count(DISTINCT project_id) AS project_count,
    count(*) AS section_count,
    sum(1000000 // scored_keys) / 1e6 AS score_gain
FROM wrong JOIN family_correctness USING (project_id, section)
WHERE project_id NOT IN (SELECT project_id FROM rejected_projects)
GROUP BY ALL
