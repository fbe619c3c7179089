-- uses: element_values
SELECT project_id, parameter_id, count(*) AS value_rows FROM element_values GROUP BY ALL
