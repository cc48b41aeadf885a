SELECT monitoring_location_id, parameter_code,
    list_sort(array_agg(DISTINCT unit_of_measure) FILTER (WHERE unit_of_measure IS NOT NULL)) AS units,
    count(*) AS rows
FROM daily_readings
GROUP BY 1, 2
HAVING count(DISTINCT unit_of_measure) >= 2
