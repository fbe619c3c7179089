-- uses: sheet_rows
SELECT DISTINCT
    nullif(cells[list_position(headers, 'Типоразмер семейства')], '') AS type_name,
    nullif(cells[list_position(headers, 'Семейство')], '') AS family_name,
    nullif(cells[list_position(headers, 'Раздел')], '') AS section
FROM sheet_rows
WHERE folder = 'system' AND sheet_no = 1
    AND list_has_all(headers, ['Типоразмер семейства', 'Семейство', 'Раздел'])
