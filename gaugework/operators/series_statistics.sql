-- needs: clean_readings
SELECT monitoring_location_id, parameter_code, statistic_id, count(*) AS obs, min(value) AS min_value,
    max(value) AS max_value, avg(value) AS mean_value, min(time) AS first_time, max(time) AS last_time
FROM clean_readings
GROUP BY 1, 2, 3
