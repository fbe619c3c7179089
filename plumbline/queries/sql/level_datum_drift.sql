-- uses: model_levels
WITH pairs AS (
    SELECT
        l.* EXCLUDE (malformed),
        d.elevation_mm AS datum_elevation_mm,
        l.elevation_mm - d.elevation_mm AS drift_mm
    FROM model_levels l
    JOIN model_levels d ON d.project_id = l.project_id AND d.level_name = l.level_name
    WHERE l.section <> 'РФ' AND d.section = 'РФ' AND drift_mm IS NOT NULL
)
FROM pairs
QUALIFY drift_mm <> 0 AND row_number() OVER (
    PARTITION BY file_id, element_id, level_name, elevation_mm
    ORDER BY abs(drift_mm), datum_elevation_mm
) = 1
