WITH split AS (
    SELECT string_split(
        regexp_replace(line_text, '^[\pZ\x09-\x0D\x{85}]+|[\pZ\x09-\x0D\x{85}]+$', '', 'g'), chr(9)
    ) AS fields
    FROM registry_lines
)
SELECT fields[2] AS guid, fields[3] AS name FROM split WHERE fields[1] = 'PARAM'
