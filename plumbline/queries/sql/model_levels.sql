-- uses: file_sections, named_values
WITH elevations AS (
    SELECT
        file_id, element_id, value,
        TRY_CAST(replace(value, ',', '.') AS DOUBLE) AS feet,
        CASE
            WHEN regexp_full_match(
                value, ' *[+-]?([0-9]+[.,]?[0-9]*|[.,][0-9]+)([eE][+-]?[0-9]+)? *'
            ) AND abs(feet) < 1e15
                THEN printf('%.0f', feet * 304.8::DOUBLE)::BIGINT
        END AS elevation_mm
    FROM named_values
    WHERE parameter_name = 'Фасад'
)
SELECT
    s.project_id, section, file_id, element_id,
    n.value AS level_name,
    elevation_mm,
    e.value IS NOT NULL AND elevation_mm IS NULL AS malformed
FROM named_values m
JOIN file_sections s USING (file_id)
LEFT JOIN (FROM named_values WHERE parameter_name = 'Имя') n USING (file_id, element_id)
LEFT JOIN elevations e USING (file_id, element_id)
WHERE m.value = 'Уровень'
