-- uses: active_projects
SELECT project_id, file_name, file_id, exported_at, count(*) OVER model AS export_count
FROM model_files SEMI JOIN active_projects USING (project_id)
WHERE file_name IS NOT NULL
WINDOW model AS (PARTITION BY project_id, file_name)
QUALIFY row_number() OVER (model ORDER BY exported_at DESC NULLS LAST, file_id DESC) = 1
