-- uses: level_name_findings
WITH stating AS (
    SELECT
        * EXCLUDE (flagged),
        replace(split_part(level_name, '_', 2), ',', '.') AS piece,
        TRY_CAST(piece AS DOUBLE) AS metres,
        CASE
            WHEN regexp_full_match(piece, '[+-]([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                AND abs(metres) < 1e15
                THEN printf('%.0f', metres * 1000)::BIGINT
        END AS named_mm
    FROM level_name_findings
    WHERE NOT flagged AND left(level_name, 4) IN ('АР_-', 'АР_+', 'КР_-', 'КР_+')
)
SELECT
    * EXCLUDE (piece, metres),
    CASE
        WHEN named_mm IS NULL THEN 'unreadable'
        WHEN coalesce(elevation_mm, 0) = 0 THEN NULL
        WHEN named_mm = 1000 * elevation_mm::HUGEINT THEN 'missing_point'
        WHEN elevation_mm > named_mm THEN 'above_name'
        WHEN elevation_mm < named_mm THEN 'below_name'
    END AS verdict
FROM stating
