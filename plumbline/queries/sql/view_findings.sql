-- uses: file_sections, named_values
WITH views AS (
    SELECT v.file_id, v.element_id, v.value AS view_name, c.value AS crop_flag
    FROM named_values v
    LEFT JOIN named_values c
        ON c.file_id = v.file_id AND c.element_id = v.element_id
            AND c.parameter_name = 'Границы 3D вида'
    WHERE v.parameter_name = 'Имя вида' AND regexp_matches(v.value, '[Nn][Aa][Vv][Ii][Ss]')
)
SELECT
    project_id, section, file_id, element_id, view_name, crop_flag,
    CASE
        WHEN count(*) OVER (PARTITION BY file_id) > 1 THEN 'duplicate'
        WHEN view_name IS NULL THEN 'missing'
        WHEN crop_flag = '1.00' THEN 'cropped'
    END AS verdict
FROM file_sections LEFT JOIN views USING (file_id)
