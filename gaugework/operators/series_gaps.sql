-- needs: clean_readings
SELECT monitoring_location_id, parameter_code, statistic_id, prev + 1 AS gap_start, day - 1 AS gap_end,
    CAST(day - prev - 1 AS INTEGER) AS gap_days
FROM (
    SELECT *, lag(day) OVER (PARTITION BY monitoring_location_id, parameter_code, statistic_id ORDER BY day) AS prev
    FROM (SELECT DISTINCT monitoring_location_id, parameter_code, statistic_id, CAST(time AS DATE) AS day
          FROM clean_readings WHERE time IS NOT NULL)
) WHERE day - prev > 1
