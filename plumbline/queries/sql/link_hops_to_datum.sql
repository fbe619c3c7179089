-- uses: file_sections, link_targets
WITH RECURSIVE reached (file_id, hops, datum_file_id) USING KEY (file_id) AS (
    SELECT file_id, 0, file_id FROM file_sections WHERE is_datum
    UNION ALL
    SELECT l.file_id, min(r.hops) + 1, min(r.datum_file_id)
    FROM reached r JOIN link_targets l ON l.target_file_id = r.file_id
    WHERE l.file_id NOT IN (SELECT file_id FROM recurring.reached)
    GROUP BY l.file_id
)
SELECT project_id, file_id, hops, datum_file_id FROM file_sections LEFT JOIN reached USING (file_id)
