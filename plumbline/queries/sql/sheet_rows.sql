SELECT r.folder, r.sheet_no, r.sheet_name, h.cells AS headers, r.cells
FROM workbook_rows r
JOIN workbook_rows h ON h.workbook = r.workbook AND h.sheet_no = r.sheet_no AND h.row_no = 1
WHERE r.row_no > 1 AND list_max(r.cells) <> ''
