-- uses: element_lookups
SELECT DISTINCT
    project_id, family_name, family_id, family_version_id, catalog_status, released, built_in,
    in_place, is_suffix_copy, known_ids, catalogued, status
FROM element_lookups
