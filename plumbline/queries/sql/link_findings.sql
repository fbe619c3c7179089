-- uses: categorized_elements, named_values
SELECT DISTINCT
    l.project_id, l.section, l.file_id, l.element_id, l.type_name,
    w.value AS workset,
    coalesce(
        NOT regexp_matches(w.value, '#|!|02_|_АР|_ВК|_КФ|_ОВ|_ЭОМ|_СС|_РФ|_КР|Связ|связ'), false
    ) AS flagged
FROM categorized_elements l
LEFT JOIN named_values w
    ON w.file_id = l.file_id AND w.element_id = l.element_id AND w.parameter_name = 'Рабочий набор'
WHERE l.category_name = 'Связанные файлы'
