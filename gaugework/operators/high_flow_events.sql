-- needs: daily_water_table
SELECT monitoring_location_id, min(day) AS start_day, max(day) AS end_day, CAST(count(*) AS INTEGER) AS days, max(q) AS peak_discharge,
    arg_min(day, (-q, day)) AS peak_day, any_value(threshold) AS threshold
FROM (
    SELECT *, CAST(day - DATE '2000-01-01' AS INTEGER) - row_number() OVER (PARTITION BY monitoring_location_id ORDER BY day) AS run
    FROM (
        SELECT monitoring_location_id, day, round(discharge, 6) AS q,
            quantile_disc(round(discharge, 6), 0.9) OVER (PARTITION BY monitoring_location_id) AS threshold
        FROM daily_water_table WHERE discharge IS NOT NULL
    ) WHERE q > threshold
)
GROUP BY monitoring_location_id, run
