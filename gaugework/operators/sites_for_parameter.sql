-- needs: clean_readings
SELECT DISTINCT monitoring_location_name AS site FROM clean_readings
WHERE parameter_name = 'Discharge' AND monitoring_location_name IS NOT NULL
