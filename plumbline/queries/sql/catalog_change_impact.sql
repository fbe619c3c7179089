-- uses: family_correctness, family_status, workbook_catalog
WITH scores_before AS (
    WITH family_catalog AS (FROM workbook_catalog) FROM ({{family_correctness}})
),
status_before AS (
    WITH family_catalog AS (FROM workbook_catalog) FROM ({{family_status}})
),
sides AS (
    SELECT *, false AS is_after FROM status_before UNION ALL SELECT *, true FROM family_status
),
changed AS (
    SELECT
        project_id, section, family_key,
        list_sort(list(DISTINCT status) FILTER (NOT is_after)) AS earlier,
        list_sort(list(DISTINCT status) FILTER (is_after)) AS later,
        list_has_any(earlier, ['approved', 'system']) AS was_correct,
        list_has_any(later, ['approved', 'system']) AS is_correct,
        list(DISTINCT file_id) AS files
    FROM sides
    WHERE is_scorable
    GROUP BY project_id, section, family_key
    HAVING earlier <> later
)
SELECT
    project_id, section,
    b.correct_family AS score_before,
    a.correct_family AS score_after,
    count(family_key) AS changed_keys,
    count(*) FILTER (is_correct AND NOT was_correct) AS gained_keys,
    count(*) FILTER (was_correct AND NOT is_correct) AS lost_keys,
    len(list_distinct(flatten(list(coalesce(files, []))))) AS affected_files
FROM scores_before b
JOIN family_correctness a USING (project_id, section)
LEFT JOIN changed USING (project_id, section)
GROUP BY project_id, section, score_before, score_after
