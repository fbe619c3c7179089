-- uses: file_sections, named_values
WITH parsed AS (
    SELECT
        file_id, element_id, parameter_name,
        CASE
            WHEN regexp_full_match(value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                THEN TRY_CAST(value AS DOUBLE)
        END AS number
    FROM named_values
    WHERE parameter_name IN ('С/Ю', 'В/З', 'Отм', 'Угол от истинного севера')
),
axes AS (
    SELECT
        file_id, element_id, parameter_name,
        CASE WHEN isfinite(number) THEN printf('%.2f', number)::DOUBLE END AS rounded,
        if(rounded = 0, 0::DOUBLE, rounded) AS x,
        rounded IS NULL AS bad
    FROM parsed
)
SELECT
    s.project_id, section, file_id, element_id,
    n.x AS north, e.x AS east, h.x AS height, a.x AS angle,
    coalesce(n.bad OR e.bad OR h.bad OR a.bad, false) AS malformed
FROM named_values m
JOIN file_sections s USING (file_id)
LEFT JOIN (FROM axes WHERE parameter_name = 'С/Ю') n USING (file_id, element_id)
LEFT JOIN (FROM axes WHERE parameter_name = 'В/З') e USING (file_id, element_id)
LEFT JOIN (FROM axes WHERE parameter_name = 'Отм') h USING (file_id, element_id)
LEFT JOIN (FROM axes WHERE parameter_name = 'Угол от истинного севера') a
    USING (file_id, element_id)
WHERE m.value = 'Базовая точка проекта'
