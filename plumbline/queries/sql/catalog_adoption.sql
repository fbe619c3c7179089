-- uses: categorized_elements
WITH versions AS (
    SELECT family_id, family_version_id, count(*) FILTER (status = 'Разрешено') > 0 AS approved
    FROM family_catalog
    WHERE family_id IS NOT NULL AND family_version_id IS NOT NULL
    GROUP BY ALL
),
counted AS (
    SELECT
        family_id, family_version_id, approved,
        count(DISTINCT project_id) AS project_count,
        count(DISTINCT file_id) AS file_count,
        count(DISTINCT (file_id, element_id)) FILTER (file_id IS NOT NULL) AS element_count
    FROM versions LEFT JOIN categorized_elements USING (family_id, family_version_id)
    GROUP BY ALL
)
SELECT
    *, element_count / nullif(sum(element_count) OVER (PARTITION BY family_id), 0) AS family_share
FROM counted
