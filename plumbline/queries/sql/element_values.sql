-- uses: file_sections
WITH raw AS (
    SELECT *, false AS inherited FROM instance_values
    UNION ALL BY NAME
    SELECT e.element_id, v.* EXCLUDE (type_id), true AS inherited
    FROM type_values v
    JOIN element_instances e ON e.file_id = v.file_id AND e.type_id = v.type_id
    WHERE v.type_id <> -1
),
numbered AS (
    SELECT
        *,
        coalesce(value_double, value_int::DOUBLE) AS number,
        CASE
            WHEN abs(number) < 4e-8 THEN 0::DECIMAL(38, 7)
            WHEN abs(number) < 1e30 THEN TRY_CAST(number::VARCHAR AS DECIMAL(38, 7))
        END AS seven_places
    FROM raw
)
SELECT
    project_id, file_id, element_id, parameter_id,
    CASE
        WHEN value_type > 0 AND parameter_id <> -1002053
            THEN regexp_replace(seven_places::VARCHAR, '0{1,5}$', '')
        ELSE coalesce(value_str, display_str)
    END AS value,
    inherited
FROM numbered
JOIN file_sections USING (file_id)
