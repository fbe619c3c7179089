-- uses: model_levels, level_name_findings
SELECT
    l.project_id, l.file_id, l.element_id, l.level_name, l.elevation_mm,
    d.level_name AS suggested_name,
    l.elevation_mm - d.elevation_mm AS gap_mm
FROM level_name_findings l
LEFT JOIN model_levels d
    ON d.project_id = l.project_id AND d.section = 'РФ'
        AND d.level_name IS NOT NULL AND d.elevation_mm IS NOT NULL
WHERE l.flagged AND l.section <> 'РФ' AND l.elevation_mm IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY l.file_id, l.element_id, l.level_name, l.elevation_mm
    ORDER BY abs(gap_mm), d.elevation_mm, d.level_name
) = 1
