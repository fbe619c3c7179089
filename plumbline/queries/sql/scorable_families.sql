-- uses: family_status
SELECT
    project_id, section, family_key, status,
    CASE
        WHEN status IN ('approved', 'system') THEN 'correct'
        WHEN status IN ('excluded', 'in_place') THEN 'ignored'
        ELSE 'incorrect'
    END AS counts_as,
    count(DISTINCT file_id) AS file_count,
    count(DISTINCT (file_id, element_id)) AS element_count
FROM family_status
WHERE is_scorable
GROUP BY ALL
