-- uses: active_projects
WITH tokens (place, token, section) AS (
    VALUES
        (1, 'АР', 'АР'), (2, 'КР', 'КР'), (3, 'ВК', 'ВК'), (4, 'ОВ', 'ОВ'), (5, 'ИТП', 'ИТП'),
        (6, 'СС', 'СС'), (7, 'КЖ', 'КР'), (8, 'ЭОМ', 'ЭОМ'), (9, 'РФ', 'РФ'), (10, 'ТМ', 'ИТП'),
        (11, 'ПТ', 'ВК'), (12, 'АИ', 'АР'), (13, 'ТХ', 'ТХ'), (14, 'ВНС', 'ВК'), (15, 'КФ', 'КФ'),
        (16, 'АПТ', 'СС'), (17, 'ТЭ', 'АР')
),
placed AS (
    SELECT project_id, file_id, file_name, coalesce(arg_min(section, place), 'Прочее') AS section
    FROM model_files
    LEFT JOIN tokens ON contains(file_name, '_' || token) OR contains(file_name, '-' || token)
    WHERE project_id IN (SELECT project_id FROM active_projects)
    GROUP BY project_id, file_id, file_name
)
SELECT *, section = 'РФ' AS is_datum FROM placed
