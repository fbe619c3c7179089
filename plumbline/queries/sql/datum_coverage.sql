-- uses: active_projects, file_sections, base_points, model_levels
WITH counted AS (
    SELECT
        project_id,
        (SELECT count(*) FROM file_sections f WHERE f.project_id = p.project_id) AS file_count,
        (
            SELECT count(*) FROM file_sections f WHERE f.project_id = p.project_id AND is_datum
        ) AS datum_files,
        (
            SELECT count(*) FROM base_points b WHERE b.project_id = p.project_id AND section = 'РФ'
        ) AS datum_rows,
        (
            SELECT count(DISTINCT level_name)
            FROM model_levels l
            WHERE l.project_id = p.project_id AND section = 'РФ'
        ) AS datum_level_names,
        (
            SELECT count(*)
            FROM file_sections f
            WHERE f.project_id = p.project_id AND file_id NOT IN (SELECT file_id FROM base_points)
        ) AS files_without_base_point
    FROM active_projects p
)
SELECT *, datum_rows = 1 AS coordinates_checked FROM counted
