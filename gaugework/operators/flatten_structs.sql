SELECT feature_id, properties.id AS properties_id, properties.agency_code AS properties_agency_code,
    properties.agency_name AS properties_agency_name,
    properties.monitoring_location_number AS properties_monitoring_location_number,
    properties.monitoring_location_name AS properties_monitoring_location_name,
    properties.district_code AS properties_district_code, properties.country_code AS properties_country_code,
    properties.country_name AS properties_country_name, properties.state_code AS properties_state_code,
    properties.state_name AS properties_state_name, properties.county_code AS properties_county_code,
    properties.county_name AS properties_county_name, properties.site_type_code AS properties_site_type_code,
    properties.site_type AS properties_site_type, properties.altitude AS properties_altitude,
    properties.drainage_area AS properties_drainage_area,
    properties.hydrologic_unit_code AS properties_hydrologic_unit_code,
    properties.time_zone_abbreviation AS properties_time_zone_abbreviation,
    properties.datum.vertical_datum AS properties_datum_vertical_datum,
    properties.datum.horizontal_datum AS properties_datum_horizontal_datum,
    geometry.type AS geometry_type, geometry.coordinates AS geometry_coordinates
FROM station_features
