SELECT geolocation_zip_code_prefix AS zip_code_prefix, COUNT(*)::BIGINT AS nb_points
FROM geo_points GROUP BY 1 ORDER BY nb_points DESC, zip_code_prefix LIMIT 10
