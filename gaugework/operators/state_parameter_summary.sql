-- needs: clean_readings
SELECT state_name, parameter_name, count(DISTINCT monitoring_location_id) AS stations, count(*) AS obs,
    avg(value) AS mean_value
FROM clean_readings
GROUP BY 1, 2
