-- uses: sheet_rows
WITH needed AS (
    SELECT [
        'Название объекта', 'Краткое наименование', 'Этап', 'Дом', 'Стадия', 'Статус',
        'Версия бренд-листа', 'Класс жилья', 'Регион', 'Версия EIR', 'Версия Revit',
        'Ответственный', 'АР', 'КР', 'ОВ', 'ВК', 'ЭОМ', 'СС', 'Код проекта ПМ'
    ] AS wanted
),
picked AS (
    SELECT [nullif(cells[list_position(headers, h)], '') FOR h IN wanted] AS c
    FROM sheet_rows JOIN needed ON list_has_all(headers, wanted)
    WHERE folder = 'assignments' AND sheet_name = 'Сводная таблица'
)
SELECT DISTINCT
    c[1] AS project_name, c[2] AS short_name, c[3] AS phase, c[4] AS building, c[5] AS stage,
    c[6] AS status, c[7] AS brand_version, c[8] AS housing_class, c[9] AS region,
    c[10] AS requirements_version, c[11] AS software_version, c[12] AS responsible,
    c[13] AS lead_ar, c[14] AS lead_kr, c[15] AS lead_ov, c[16] AS lead_vk, c[17] AS lead_eom,
    c[18] AS lead_ss, c[19] AS project_code
FROM picked
