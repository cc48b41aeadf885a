-- needs: clean_readings
SELECT site, parameter, n, q[1] AS p10, q[2] AS p50, q[3] AS p90 FROM (
    SELECT monitoring_location_name AS site, parameter_name AS parameter, count(*) AS n,
        quantile_cont(value, [0.1, 0.5, 0.9]) AS q
    FROM clean_readings
    WHERE monitoring_location_name IS NOT NULL AND parameter_name IS NOT NULL
    GROUP BY 1, 2
)
