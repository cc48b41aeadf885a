-- needs: clean_readings
SELECT monitoring_location_name AS site FROM clean_readings
WHERE monitoring_location_name IS NOT NULL AND parameter_name IN ('Discharge', 'Temperature, water')
GROUP BY 1
HAVING count_if(parameter_name = 'Discharge') > 0 AND count_if(parameter_name = 'Temperature, water') > 0
