SELECT DISTINCT * FROM family_catalog
