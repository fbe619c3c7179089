-- uses: file_sections, model_levels
SELECT
    l.* EXCLUDE (malformed),
    count(*) OVER (PARTITION BY l.file_id, elevation_mm) AS level_count,
    concat('Модель: ', file_name, ' дублируется отметка: ', elevation_mm) AS message
FROM model_levels l JOIN file_sections f ON f.file_id = l.file_id
WHERE NOT is_datum AND elevation_mm IS NOT NULL
QUALIFY level_count > 1
