-- uses: active_projects, file_sections, catalog_versions
WITH audited AS (SELECT file_id, true AS kept FROM file_sections)
SELECT
    'projects' AS table_name,
    count(*) AS rows_read,
    (SELECT count(*) FROM active_projects) AS rows_kept
FROM projects
UNION ALL
SELECT 'model_files', count(*), count(kept) FROM model_files LEFT JOIN audited USING (file_id)
UNION ALL
SELECT 'element_instances', count(*), count(kept) FILTER (type_id <> -1)
FROM element_instances LEFT JOIN audited USING (file_id)
UNION ALL
SELECT 'element_types', count(*), count(kept) FROM element_types LEFT JOIN audited USING (file_id)
UNION ALL
SELECT 'file_families', count(*), count(kept) FROM file_families LEFT JOIN audited USING (file_id)
UNION ALL
SELECT 'instance_values', count(*), count(kept)
FROM instance_values LEFT JOIN audited USING (file_id)
UNION ALL
SELECT 'type_values', count(*), count(kept) FROM type_values LEFT JOIN audited USING (file_id)
UNION ALL
SELECT 'parameter_defs', count(*), count(kept) FROM parameter_defs LEFT JOIN audited USING (file_id)
UNION ALL
SELECT 'categories', count(*), count(*) FROM categories
UNION ALL
SELECT 'family_catalog', count(*), (SELECT count(*) FROM catalog_versions) FROM family_catalog
