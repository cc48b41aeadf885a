SELECT monitoring_location_id,
    coalesce(list_sort(array_agg(DISTINCT parameter_code) FILTER (WHERE parameter_code IS NOT NULL)), []) AS parameter_codes,
    CAST(count(DISTINCT parameter_code) AS INTEGER) AS n_parameters, count(*) AS rows
FROM daily_readings
GROUP BY 1
