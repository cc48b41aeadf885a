SELECT monitoring_location_id, count(*) AS rows
FROM daily_readings r
WHERE NOT EXISTS (SELECT 1 FROM station_features s WHERE s.properties.id = r.monitoring_location_id)
GROUP BY 1
