-- needs: merge_revisions
SELECT monitoring_location_id, day, avg(CASE WHEN flow THEN v END) AS discharge,
    avg(CASE WHEN NOT flow THEN v END) AS water_temperature,
    bool_and(approval_status IS NOT NULL AND approval_status = 'Approved') AS approved
FROM (
    SELECT monitoring_location_id, approval_status, parameter_code = '00071' AS flow,
        CAST(CASE WHEN regexp_matches(t, '^([0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?)(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$')
             THEN TRY_CAST(regexp_extract(t, '^([0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?)', 1) AS TIMESTAMP)
        END AS DATE) AS day,
        CASE WHEN parameter_code = '00013' THEN (x - 32) * 5 / 9 ELSE x END AS v
    FROM (
        SELECT *, regexp_replace(time, '^\s+|\s+$', '', 'g') AS t,
            CASE WHEN regexp_matches(regexp_replace(value, '^\s+|\s+$', '', 'g'), '^[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))$')
                 THEN TRY_CAST(regexp_replace(value, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS x
        FROM merge_revisions WHERE statistic_id = '10003' AND parameter_code IN ('00071', '00012', '00013')
    )
)
WHERE day IS NOT NULL AND isfinite(v) AND CASE WHEN flow THEN v >= 0 ELSE v BETWEEN -5 AND 50 END
GROUP BY 1, 2
