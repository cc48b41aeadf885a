SELECT
    *,
    CASE WHEN regexp_matches(t, '^([0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?)(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$')
         THEN TRY_CAST(regexp_extract(t, '^([0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?)', 1) AS TIMESTAMP)
    END AS p_time,
    CASE WHEN regexp_matches(v, '^[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))$')
         THEN TRY_CAST(v AS DOUBLE)
    END AS p_value,
    CASE WHEN regexp_matches(m, '^([0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?)(Z|[+-][0-9]{2}:?[0-9]{2})?$')
         THEN TRY_CAST(
             regexp_extract(m, '^([0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?)', 1)
             || coalesce(nullif(regexp_extract(m, '(Z|[+-][0-9]{2}:?[0-9]{2})$', 1), ''), 'Z')
             AS TIMESTAMPTZ)
    END AS p_last_modified
FROM (
    SELECT *,
        regexp_replace(time, '^\s+|\s+$', '', 'g') AS t,
        regexp_replace(value, '^\s+|\s+$', '', 'g') AS v,
        regexp_replace(last_modified, '^\s+|\s+$', '', 'g') AS m
    FROM daily_readings
)
