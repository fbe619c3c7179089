WITH layouts (folder, sheet_names, wanted) AS (
    VALUES
        ('system', NULL, ['Типоразмер семейства', 'Семейство', 'Раздел']),
        ('catalog', NULL, [
            'Id семейства', 'Id версии', 'Имя семейства', 'Номер версии', 'Статус',
            'Функциональный Тип', 'Функциональный Подтип'
        ]),
        ('assignments', ['Сводная таблица'], [
            'Название объекта', 'Краткое наименование', 'Этап', 'Дом', 'Стадия', 'Статус',
            'Версия бренд-листа', 'Класс жилья', 'Регион', 'Версия EIR', 'Версия Revit',
            'Ответственный', 'АР', 'КР', 'ОВ', 'ВК', 'ЭОМ', 'СС', 'Код проекта ПМ'
        ]),
        ('scope', [s || '_Семейства' FOR s IN ['АР', 'ВК', 'КР', 'ИТП', 'ОВ', 'СС', 'ЭОМ']], [
            'Проектный элемент', 'Семейство'
        ])
),
sheets AS (
    SELECT
        folder, workbook, sheet_no, sheet_name,
        any_value(cells) FILTER (row_no = 1) AS headers,
        count(*) FILTER (row_no > 1 AND list_max(cells) <> '') AS data_rows
    FROM workbook_rows
    GROUP BY ALL
),
checked AS (
    SELECT
        *,
        coalesce(list_contains(sheet_names, sheet_name), sheet_no = 1) AS needed,
        [h FOR h IN wanted IF list_contains(headers, h) IS NOT TRUE] AS missing
    FROM sheets JOIN layouts USING (folder)
),
absent AS (
    SELECT folder, workbook, unnest(sheet_names) AS sheet_name FROM checked
    EXCEPT
    SELECT folder, workbook, sheet_name FROM checked
)
SELECT
    folder, workbook, sheet_name,
    CASE
        WHEN NOT needed THEN 'ignored'
        WHEN len(missing) > 0 THEN 'missing_header'
        ELSE 'read'
    END AS outcome,
    CASE WHEN outcome = 'missing_header' THEN array_to_string(missing, ', ') END AS missing_headers,
    data_rows
FROM checked
UNION ALL
SELECT *, 'missing_sheet', NULL, 0 FROM absent
