-- uses: model_levels
SELECT
    * EXCLUDE (malformed),
    NOT EXISTS (
        SELECT 1
        FROM model_levels d
        WHERE d.project_id = l.project_id AND d.section = 'РФ' AND d.level_name = l.level_name
    ) AS flagged
FROM model_levels l
