SELECT COUNT(*)::BIGINT AS nb_rows, COUNT(DISTINCT geolocation_zip_code_prefix)::BIGINT AS nb_zip_prefixes
FROM geo_points
