-- needs: parse_readings
SELECT monitoring_location_id, count(*) AS dated_rows, count_if(lag_days > 14) AS late_rows,
    max(lag_days) AS max_lag_days
FROM (
    SELECT monitoring_location_id,
        CAST(floor((epoch_us(last_modified) - epoch_us(timezone('UTC', time))) / CAST(86400000000 AS DOUBLE)) AS BIGINT) AS lag_days
    FROM parse_readings
    WHERE time IS NOT NULL AND last_modified IS NOT NULL
)
GROUP BY 1
