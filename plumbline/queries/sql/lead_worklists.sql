-- uses: findings_export, project_assignments
WITH people AS (
    SELECT
        project_id, section,
        list(DISTINCT lead) FILTER (lead IS NOT NULL) AS leads,
        list(DISTINCT responsible) FILTER (responsible IS NOT NULL) AS responsibles
    FROM (
        SELECT
            project_id, section, responsible,
            CASE section
                WHEN 'АР' THEN lead_ar WHEN 'КР' THEN lead_kr WHEN 'ОВ' THEN lead_ov
                WHEN 'ВК' THEN lead_vk WHEN 'ЭОМ' THEN lead_eom WHEN 'СС' THEN lead_ss
            END AS lead
        FROM (SELECT DISTINCT project_id, section FROM findings_export)
        JOIN projects USING (project_id)
        LEFT JOIN project_assignments USING (project_name)
    )
    GROUP BY ALL
),
routed AS (
    SELECT
        unnest(coalesce(leads, responsibles, [NULL])) AS person,
        project_id, section, file_id,
        CASE
            WHEN leads IS NOT NULL THEN 'lead'
            WHEN responsibles IS NOT NULL THEN 'responsible'
            ELSE 'unassigned'
        END AS role
    FROM findings_export JOIN people USING (project_id, section)
)
SELECT
    person, project_id, section, role,
    count(*) AS finding_count,
    count(DISTINCT file_id) AS file_count
FROM routed
GROUP BY ALL
