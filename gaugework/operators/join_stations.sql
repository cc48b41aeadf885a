SELECT r.*, s.properties.id AS location_id, s.properties.agency_name AS agency_name,
    s.properties.monitoring_location_name AS monitoring_location_name,
    s.properties.country_name AS country_name, s.properties.state_name AS state_name,
    s.properties.county_name AS county_name, s.properties.site_type AS site_type
FROM daily_readings r
LEFT JOIN station_features s ON r.monitoring_location_id IS NOT DISTINCT FROM s.properties.id
