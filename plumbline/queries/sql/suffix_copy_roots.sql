-- uses: suffix_copies
SELECT
    c.project_id, c.family_name,
    arg_max(o.family_name, length(o.family_name)) AS root_name,
    (length(c.family_name) - max(length(o.family_name)))::INTEGER AS depth
FROM suffix_copies c
JOIN suffix_copies o ON o.project_id = c.project_id AND starts_with(c.family_name, o.family_name)
WHERE c.is_suffix_copy AND NOT o.is_suffix_copy
GROUP BY c.project_id, c.family_name
