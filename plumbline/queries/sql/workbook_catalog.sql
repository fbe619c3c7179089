-- uses: sheet_rows
WITH needed AS (
    SELECT [
        'Id семейства', 'Id версии', 'Имя семейства', 'Номер версии', 'Статус',
        'Функциональный Тип', 'Функциональный Подтип'
    ] AS wanted
),
picked AS (
    SELECT [nullif(cells[list_position(headers, h)], '') FOR h IN wanted] AS c
    FROM sheet_rows JOIN needed ON list_has_all(headers, wanted)
    WHERE folder = 'catalog' AND sheet_no = 1
)
SELECT DISTINCT
    TRY_CAST(regexp_extract(c[1], '^-?[0-9]+$') AS BIGINT) AS family_id,
    TRY_CAST(regexp_extract(c[2], '^-?[0-9]+$') AS BIGINT) AS family_version_id,
    c[3] AS family_name,
    TRY_CAST(regexp_extract(c[4], '^-?[0-9]+$') AS INTEGER) AS version_number,
    c[5] AS status,
    c[6] AS functional_type,
    c[7] AS functional_subtype
FROM picked
