-- uses: file_sections, element_values
WITH models AS (
    SELECT
        project_id, file_name,
        file_id AS latest_file_id,
        lead(file_id) OVER newest_first AS previous_file_id
    FROM model_files SEMI JOIN file_sections USING (file_id)
    WHERE file_name IS NOT NULL
    WINDOW newest_first AS (
        PARTITION BY project_id, file_name ORDER BY exported_at DESC NULLS LAST, file_id DESC
    )
    QUALIFY row_number() OVER newest_first = 1 AND previous_file_id IS NOT NULL
),
names AS (SELECT file_id, parameter_id, min(parameter_name) AS name FROM parameter_defs GROUP BY ALL),
facts AS (
    SELECT
        file_id, element_id, category_id,
        [category_id::VARCHAR, family_name, type_name, family_id::VARCHAR, family_version_id::VARCHAR]
            AS fact
    FROM element_instances
    LEFT JOIN (SELECT DISTINCT * FROM element_types) USING (file_id, type_id)
    LEFT JOIN (SELECT DISTINCT * FROM file_families) USING (file_id, local_family_id)
    UNION ALL
    SELECT file_id, element_id, NULL, [name, value]
    FROM element_values LEFT JOIN names USING (file_id, parameter_id)
),
elements AS (
    SELECT file_id, element_id, min(category_id) AS category_id, list_sort(list(fact)) AS content
    FROM facts
    GROUP BY file_id, element_id
),
contents AS (
    SELECT
        latest_file_id, category_id, content,
        count(*) FILTER (file_id = latest_file_id) AS latest,
        count(*) FILTER (file_id = previous_file_id) AS previous
    FROM (SELECT *, unnest([latest_file_id, previous_file_id]) AS file_id FROM models)
    JOIN elements USING (file_id)
    GROUP BY ALL
),
per_category AS (
    SELECT
        latest_file_id, category_id,
        sum(least(latest, previous)) AS same,
        sum(greatest(latest - previous, 0)) AS came,
        sum(greatest(previous - latest, 0)) AS went
    FROM contents
    GROUP BY ALL
)
SELECT
    project_id, file_name, latest_file_id, previous_file_id,
    coalesce(sum(greatest(came - went, 0)), 0)::BIGINT AS added,
    coalesce(sum(greatest(went - came, 0)), 0)::BIGINT AS removed,
    coalesce(sum(least(came, went)), 0)::BIGINT AS changed,
    coalesce(sum(same), 0)::BIGINT AS unchanged
FROM models LEFT JOIN per_category USING (latest_file_id)
GROUP BY ALL
