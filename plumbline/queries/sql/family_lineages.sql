-- uses: categorized_elements
WITH RECURSIVE pairs AS (
    FROM (
        SELECT family_id, family_name FROM family_catalog
        UNION
        SELECT family_id, family_name FROM categorized_elements
    )
    WHERE family_id IS NOT NULL AND family_name <> ''
),
related (family_id, relative_id) AS (
    SELECT family_id, family_id FROM pairs
    UNION
    SELECT r.family_id, b.family_id
    FROM related r
    JOIN pairs a ON a.family_id = r.relative_id
    JOIN pairs b ON b.family_name = a.family_name
)
SELECT
    family_id,
    min(relative_id) AS lineage_id,
    count(*) AS lineage_size,
    (SELECT count(*) FROM pairs p WHERE p.family_id = r.family_id) AS name_count
FROM related r
GROUP BY family_id
