SELECT properties.state_name AS state_name, properties.county_name AS county_name,
    properties.site_type AS site_type, count(DISTINCT properties.id) AS stations
FROM station_features
WHERE properties.id IS NOT NULL
GROUP BY 1, 2, 3
