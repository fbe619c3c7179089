-- uses: project_sections, categorized_elements, section_family_lists
WITH listed AS (
    SELECT project_id, section, family_name, true AS is_listed
    FROM project_sections
    JOIN (SELECT DISTINCT section, family_name FROM section_family_lists) USING (section)
),
used AS (
    SELECT DISTINCT project_id, section, family_name, true AS is_used
    FROM categorized_elements
    WHERE is_scorable AND section IN (SELECT section FROM section_family_lists)
)
SELECT
    project_id, section,
    count(*) FILTER (is_listed AND is_used) AS listed_used,
    count(*) FILTER (is_used IS NULL) AS listed_unused,
    count(*) FILTER (is_listed IS NULL) AS unlisted_used
FROM listed FULL JOIN used USING (project_id, section, family_name)
GROUP BY ALL
