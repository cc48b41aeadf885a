-- needs: trailing_window
SELECT replace(a.full_name, ', NM', '') AS site, a.parameter_name AS parameter, l.unit_of_measure AS unit,
    a.obs, round_even(a.mn * 100, 0) / 100 AS min_value, round_even(a.mx * 100, 0) / 100 AS max_value,
    round_even(a.mean * 100, 0) / 100 AS avg_value, round_even(l.value * 100, 0) / 100 AS recent,
    strftime(a.last_time, '%Y-%m-%d') AS recent_date,
    CAST(row_number() OVER (ORDER BY a.full_name, a.parameter_name) AS INTEGER) AS rank
FROM (
    SELECT monitoring_location_name AS full_name, parameter_name, count(*) AS obs,
        min(value) AS mn, max(value) AS mx, max(time) AS last_time,
        CASE WHEN count(TRY_CAST(value AS DECIMAL(38,10))) = count(*)
             THEN CAST(sum(TRY_CAST(value AS DECIMAL(38,10))) AS DOUBLE) / count(*)
             ELSE avg(value) END AS mean
    FROM trailing_window
    WHERE monitoring_location_name IS NOT NULL AND parameter_name IS NOT NULL
    GROUP BY 1, 2
) a
JOIN (
    SELECT monitoring_location_name AS full_name, parameter_name, value, unit_of_measure,
        row_number() OVER (
            PARTITION BY monitoring_location_name, parameter_name
            ORDER BY (time IS NULL) DESC, time DESC, id DESC, last_modified DESC NULLS LAST,
                     value DESC, unit_of_measure DESC NULLS LAST) AS rn
    FROM trailing_window
    WHERE monitoring_location_name IS NOT NULL AND parameter_name IS NOT NULL
) l ON a.full_name = l.full_name AND a.parameter_name = l.parameter_name AND l.rn = 1
