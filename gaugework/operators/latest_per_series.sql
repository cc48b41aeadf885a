-- needs: clean_readings
SELECT site, parameter, id, time, value, unit_of_measure, statistic_id FROM (
    SELECT monitoring_location_name AS site, parameter_name AS parameter, id, time, value, unit_of_measure,
        statistic_id,
        row_number() OVER (PARTITION BY monitoring_location_name, parameter_name
            ORDER BY (time IS NULL) DESC, time DESC, id DESC, last_modified DESC NULLS LAST, value DESC,
                     unit_of_measure DESC NULLS LAST, statistic_id DESC NULLS LAST) AS rn
    FROM clean_readings
    WHERE monitoring_location_name IS NOT NULL AND parameter_name IS NOT NULL
) WHERE rn = 1
