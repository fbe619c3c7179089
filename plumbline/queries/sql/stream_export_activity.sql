-- uses: file_sections
SELECT
    date_trunc('week', exported_at)::TIMESTAMP AS week_start,
    section,
    count(*) AS file_count,
    count(*) FILTER (date_trunc('week', loaded_at) > date_trunc('week', exported_at)) AS late_files,
    max(loaded_at) AS last_loaded_at
FROM model_files JOIN file_sections USING (file_id)
GROUP BY ALL
