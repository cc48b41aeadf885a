-- needs: parse_readings
SELECT parameter_code, CAST(time AS DATE) AS day, count(*) AS rows, count(DISTINCT monitoring_location_id) AS stations
FROM parse_readings
WHERE time IS NOT NULL
GROUP BY 1, 2
