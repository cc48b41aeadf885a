-- needs: join_stations
SELECT monitoring_location_id, total_rows, total_non_null_obs, missing_value_count, zero_value_count,
    round_even(CAST(missing_value_count AS DOUBLE) / total_rows * 100 * 100, 0) / 100 AS missing_pct,
    CASE WHEN total_non_null_obs > 0
         THEN round_even(CAST(zero_value_count AS DOUBLE) / total_non_null_obs * 100 * 100, 0) / 100 END AS zero_pct
FROM (
    SELECT monitoring_location_id, count(*) AS total_rows, count(v) AS total_non_null_obs,
        count(*) - count(v) AS missing_value_count, count_if(v = 0) AS zero_value_count
    FROM (
        SELECT monitoring_location_id,
            CASE WHEN regexp_matches(t, '^[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))$')
                 THEN TRY_CAST(t AS DOUBLE) END AS v
        FROM (SELECT *, regexp_replace(value, '^\s+|\s+$', '', 'g') AS t FROM join_stations)
    )
    GROUP BY 1
)
