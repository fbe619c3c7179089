-- uses: file_sections
SELECT DISTINCT project_id, section FROM file_sections
