-- uses: element_values
SELECT
    project_id, file_id, element_id, parameter_id,
    count(*) FILTER (NOT inherited) AS own_rows,
    count(*) FILTER (inherited) AS inherited_rows,
    count(DISTINCT [value]) AS distinct_values
FROM element_values
GROUP BY ALL
HAVING count(*) > 1
