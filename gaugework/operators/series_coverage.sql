-- needs: clean_readings
SELECT monitoring_location_id, parameter_code, statistic_id, first_day, last_day, span_days, days_with_data,
    round_even(CAST(days_with_data AS DOUBLE) / span_days * 100 * 100, 0) / 100 AS coverage_pct
FROM (
    SELECT monitoring_location_id, parameter_code, statistic_id, min(CAST(time AS DATE)) AS first_day,
        max(CAST(time AS DATE)) AS last_day,
        CAST(max(CAST(time AS DATE)) - min(CAST(time AS DATE)) + 1 AS INTEGER) AS span_days,
        CAST(count(DISTINCT CAST(time AS DATE)) AS INTEGER) AS days_with_data
    FROM clean_readings WHERE time IS NOT NULL
    GROUP BY 1, 2, 3
)
