-- needs: clean_readings, sites_with_both
SELECT site, parameter, axis, seq, time, value,
    first_value(unit_of_measure) OVER (PARTITION BY site, parameter ORDER BY seq) AS series_unit
FROM (
    SELECT c.monitoring_location_name AS site, c.parameter_name AS parameter,
        CAST(CASE WHEN c.parameter_name = 'Discharge' THEN 1 ELSE 2 END AS INTEGER) AS axis,
        row_number() OVER (PARTITION BY c.monitoring_location_name, c.parameter_name
            ORDER BY c.time ASC NULLS LAST, c.id, c.last_modified ASC NULLS FIRST, c.value) AS seq,
        c.time, c.value, c.unit_of_measure
    FROM clean_readings c JOIN sites_with_both s ON c.monitoring_location_name = s.site
    WHERE c.parameter_name IN ('Discharge', 'Temperature, water')
)
