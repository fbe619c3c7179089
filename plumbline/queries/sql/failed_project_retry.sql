-- uses: project_outcomes
WITH loaded_in_time AS MATERIALIZED (
    FROM model_files WHERE loaded_at IS NULL OR loaded_at < TIMESTAMP '2024-04-08'
),
first_attempt AS MATERIALIZED (
    WITH model_files AS (FROM loaded_in_time) FROM ({{project_outcomes}})
),
provoked AS (
    SELECT DISTINCT project_id FROM first_attempt WHERE outcome = 'published' ORDER BY 1 LIMIT 12
),
failing_again AS (FROM provoked ORDER BY 1 LIMIT 1),
last_attempts AS (
    SELECT *, 1 AS attempts FROM first_attempt ANTI JOIN provoked USING (project_id)
    UNION ALL BY NAME
    SELECT *, 2 AS attempts
    FROM project_outcomes
    SEMI JOIN provoked USING (project_id)
    ANTI JOIN failing_again USING (project_id)
    UNION ALL BY NAME
    SELECT project_id, 'failed' AS outcome, 2 AS attempts
    FROM failing_again
    WHERE project_id IN (SELECT project_id FROM project_outcomes WHERE outcome = 'published')
    UNION ALL BY NAME
    SELECT *, 2 AS attempts
    FROM project_outcomes
    SEMI JOIN failing_again USING (project_id)
    WHERE outcome = 'rejected'
)
SELECT
    TIMESTAMP '2024-04-08' AS datetime, project_id, section, outcome, attempts::BIGINT AS attempts,
    COLUMNS('^errors_'), correct_family
FROM last_attempts
