SELECT COUNT(*)::BIGINT AS nb_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng,
                                              geolocation_city, geolocation_state FROM geo_points))::BIGINT AS nb_distinct
FROM geo_points
