SELECT properties.id AS id, properties.agency_code AS agency_code, properties.agency_name AS agency_name,
    properties.monitoring_location_number AS monitoring_location_number,
    properties.monitoring_location_name AS monitoring_location_name, properties.district_code AS district_code,
    properties.country_code AS country_code, properties.country_name AS country_name,
    properties.state_code AS state_code, properties.state_name AS state_name,
    properties.county_code AS county_code, properties.county_name AS county_name,
    properties.site_type_code AS site_type_code, properties.site_type AS site_type,
    properties.altitude AS altitude, properties.drainage_area AS drainage_area,
    properties.hydrologic_unit_code AS hydrologic_unit_code,
    properties.time_zone_abbreviation AS time_zone_abbreviation,
    properties.datum.vertical_datum AS datum_vertical_datum,
    properties.datum.horizontal_datum AS datum_horizontal_datum
FROM station_features
