-- needs: clean_readings, sites_with_both
SELECT a.monitoring_location_name AS site, a.time, strftime(a.time, '%Y-%m-%d') AS date,
    a.value AS param1_value, a.unit_of_measure AS param1_unit, b.value AS param2_value,
    b.unit_of_measure AS param2_unit
FROM clean_readings a
JOIN clean_readings b ON a.monitoring_location_name = b.monitoring_location_name AND a.time IS NOT DISTINCT FROM b.time
WHERE a.parameter_name = 'Discharge' AND b.parameter_name = 'Temperature, water'
  AND a.monitoring_location_name IN (SELECT site FROM sites_with_both)
