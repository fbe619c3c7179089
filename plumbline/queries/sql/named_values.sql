-- uses: element_values, parameter_dictionary
SELECT project_id, v.file_id, element_id, parameter_id, parameter_name, value
FROM element_values v
LEFT JOIN parameter_dictionary USING (project_id, parameter_id)
