-- uses: file_sections, parameter_registry
WITH shared AS (
    SELECT
        project_id, file_id, guid,
        parameter_name IS NOT NULL AND NOT EXISTS (
            SELECT 1 FROM parameter_registry r WHERE r.guid = d.guid AND r.name = d.parameter_name
        ) AS renamed
    FROM parameter_defs d JOIN file_sections USING (file_id)
    WHERE from_shared = 1
),
registered AS (SELECT guid, true AS listed, min(name) AS name FROM parameter_registry GROUP BY guid)
SELECT
    guid,
    listed IS NOT NULL AS in_registry,
    name AS registry_name,
    count(DISTINCT project_id) AS project_count,
    count(DISTINCT file_id) AS file_count,
    count(DISTINCT file_id) FILTER (listed AND renamed) AS renamed_files
FROM shared FULL JOIN registered USING (guid)
WHERE guid NOT IN ('', '0')
GROUP BY ALL
