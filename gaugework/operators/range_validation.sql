-- needs: clean_readings
SELECT id, monitoring_location_id, parameter_code, time, value,
    CASE WHEN parameter_code = '00071' AND value < 0 THEN 'below'
         WHEN parameter_code = '00012' AND value < -5 THEN 'below'
         WHEN parameter_code = '00012' AND value > 50 THEN 'above' END AS reason
FROM clean_readings
WHERE (parameter_code = '00071' AND value < 0) OR (parameter_code = '00012' AND (value < -5 OR value > 50))
