-- needs: clean_readings
SELECT a.monitoring_location_id, a.time, a.id AS param1_id, a.value AS param1_value,
    a.unit_of_measure AS param1_unit, b.id AS param2_id, b.value AS param2_value, b.unit_of_measure AS param2_unit
FROM clean_readings a
JOIN clean_readings b ON a.monitoring_location_id = b.monitoring_location_id AND a.time IS NOT DISTINCT FROM b.time
WHERE a.parameter_name = 'Discharge' AND b.parameter_name = 'Temperature, water'
