SELECT skill_id AS skill_key, ifnull(skills, 'Unknown') AS skill_name, ifnull(type, 'Unknown') AS skill_type
FROM skill_catalog
