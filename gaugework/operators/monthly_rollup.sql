-- needs: clean_readings
SELECT monitoring_location_id, parameter_code, statistic_id, CAST(date_trunc('month', time) AS DATE) AS month,
    count(*) AS obs, min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM clean_readings
WHERE time IS NOT NULL
GROUP BY 1, 2, 3, 4
