-- needs: parse_readings
SELECT r.id, r.monitoring_location_id, s.properties.monitoring_location_name AS monitoring_location_name,
    s.properties.site_type AS site_type, r.time, r.last_modified, r.parameter_code, p.parameter_name,
    r.value, r.unit_of_measure, r.statistic_id, st.statistic_description, r.approval_status,
    s.properties.agency_name AS agency_name, s.properties.state_name AS state_name,
    s.properties.county_name AS county_name
FROM parse_readings r
LEFT JOIN station_features s ON r.monitoring_location_id IS NOT DISTINCT FROM s.properties.id
LEFT JOIN (SELECT DISTINCT id, parameter_name FROM parameter_catalog) p
    ON r.parameter_code IS NOT DISTINCT FROM p.id
LEFT JOIN (SELECT DISTINCT id, statistic_description FROM statistic_catalog) st
    ON r.statistic_id IS NOT DISTINCT FROM st.id
WHERE r.value IS NOT NULL
