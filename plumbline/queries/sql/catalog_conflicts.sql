SELECT
    family_id, family_version_id,
    count(*) AS catalog_rows,
    count(DISTINCT [family_name]) AS name_count,
    count(DISTINCT [version_number]) AS number_count,
    count(DISTINCT [status]) AS status_count,
    count(*) FILTER (status = 'Разрешено') > 0 AND status_count > 1 AS approval_disputed
FROM family_catalog
GROUP BY family_id, family_version_id
HAVING name_count > 1 OR number_count > 1 OR status_count > 1
