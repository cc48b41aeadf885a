SELECT id, monitoring_location_id, value, time, value_problem, time_problem FROM (
    SELECT id, monitoring_location_id, value, time,
        CASE WHEN value IS NULL THEN 'missing'
             WHEN NOT regexp_matches(v, '^[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))$')
                  OR TRY_CAST(v AS DOUBLE) IS NULL THEN 'unparseable' END AS value_problem,
        CASE WHEN time IS NULL THEN 'missing'
             WHEN NOT regexp_matches(t, '^([0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?)(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$')
                  OR TRY_CAST(regexp_extract(t, '^([0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?)', 1) AS TIMESTAMP) IS NULL
             THEN 'unparseable' END AS time_problem
    FROM (SELECT *, regexp_replace(value, '^\s+|\s+$', '', 'g') AS v,
                 regexp_replace(time, '^\s+|\s+$', '', 'g') AS t FROM daily_readings)
) WHERE value_problem IS NOT NULL OR time_problem IS NOT NULL
