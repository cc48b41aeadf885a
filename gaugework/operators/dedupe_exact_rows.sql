SELECT id, monitoring_location_id, parameter_code, statistic_id, time, value, unit_of_measure, approval_status,
    qualifier, last_modified, count(*) AS copies
FROM daily_readings
GROUP BY ALL
