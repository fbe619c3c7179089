-- uses: file_sections, parameter_dictionary, duplicate_parameters
SELECT
    project_id, section,
    count(*) FILTER (
        file_id IN (
            SELECT file_id FROM parameter_dictionary WHERE origin IN ('project', 'foreign_shared')
        )
    ) AS nonstandard_files,
    count(*) FILTER (
        file_id IN (SELECT file_id FROM duplicate_parameters WHERE actionable)
    ) AS duplicate_files,
    nonstandard_files + duplicate_files AS errors_checking_parameters
FROM file_sections
GROUP BY project_id, section
