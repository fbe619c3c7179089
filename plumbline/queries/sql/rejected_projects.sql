-- uses: data_faults
SELECT project_id, reason, count(*) AS bad_rows FROM data_faults GROUP BY ALL
