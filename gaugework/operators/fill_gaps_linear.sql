-- needs: clean_readings
WITH obs AS (
    SELECT monitoring_location_id, parameter_code, statistic_id, CAST(time AS DATE) AS day, avg(value) AS value
    FROM clean_readings WHERE time IS NOT NULL
    GROUP BY 1, 2, 3, 4
), nxt AS (
    SELECT *, lead(day) OVER w AS next_day, lead(value) OVER w AS next_value FROM obs
    WINDOW w AS (PARTITION BY monitoring_location_id, parameter_code, statistic_id ORDER BY day)
)
SELECT monitoring_location_id, parameter_code, statistic_id, day, value, false AS filled FROM nxt
UNION ALL
SELECT monitoring_location_id, parameter_code, statistic_id, CAST(d AS DATE) AS day,
    value + (next_value - value) * (CAST(d AS DATE) - day) / CAST(next_day - day AS DOUBLE) AS value, true AS filled
FROM nxt, generate_series(day + 1, next_day - 1, INTERVAL 1 DAY) AS g(d)
WHERE next_day - day > 1
