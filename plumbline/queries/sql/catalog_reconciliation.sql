-- uses: workbook_catalog
WITH kept AS (
    SELECT
        family_id, family_version_id,
        list_sort(list(DISTINCT (family_name, version_number, status))) AS records
    FROM family_catalog
    GROUP BY ALL
),
exported AS (
    SELECT
        family_id, family_version_id,
        list_sort(list(DISTINCT (family_name, version_number, status))) AS records
    FROM workbook_catalog
    GROUP BY ALL
)
SELECT
    family_id, family_version_id,
    CASE
        WHEN e.records IS NULL THEN 'database_only'
        WHEN k.records IS NULL THEN 'workbook_only'
        WHEN k.records IS NOT DISTINCT FROM e.records THEN 'same'
        ELSE 'different'
    END AS outcome
FROM kept k FULL JOIN exported e USING (family_id, family_version_id)
WHERE family_id IS NOT NULL AND family_version_id IS NOT NULL
