-- uses: sheet_rows
SELECT
    nullif(cells[list_position(headers, 'Проектный элемент')], '') AS design_element,
    cells[list_position(headers, 'Семейство')] AS family_name,
    split_part(sheet_name, '_', 1) AS section
FROM sheet_rows
WHERE folder = 'scope'
    AND regexp_full_match(sheet_name, '(АР|ВК|КР|ИТП|ОВ|СС|ЭОМ)_Семейства')
    AND list_has_all(headers, ['Проектный элемент', 'Семейство'])
    AND family_name NOT IN ('', '–', '-', '/xa0', chr(160))
