-- needs: ingest_reading_pages
SELECT id, monitoring_location_id, parameter_code, statistic_id, time, value, unit_of_measure, approval_status,
    qualifier, last_modified, source FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY
        CASE WHEN regexp_matches(m, '^([0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?)(Z|[+-][0-9]{2}:?[0-9]{2})?$')
             THEN TRY_CAST(
                 regexp_extract(m, '^([0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?)', 1)
                 || coalesce(nullif(regexp_extract(m, '(Z|[+-][0-9]{2}:?[0-9]{2})$', 1), ''), 'Z') AS TIMESTAMPTZ)
        END DESC NULLS LAST,
        prio DESC, fetched_at DESC NULLS LAST, page_id DESC NULLS LAST, pos DESC NULLS LAST, last_modified DESC) AS rn
    FROM (
        SELECT *, regexp_replace(last_modified, '^\s+|\s+$', '', 'g') AS m FROM (
            SELECT id, monitoring_location_id, parameter_code, statistic_id, time, value, unit_of_measure,
                approval_status, qualifier, last_modified, 'stored' AS source, 0 AS prio,
                CAST(NULL AS TIMESTAMPTZ) AS fetched_at, CAST(NULL AS BIGINT) AS page_id, CAST(NULL AS INTEGER) AS pos
            FROM daily_readings
            UNION ALL
            SELECT i.id, i.monitoring_location_id, i.parameter_code, i.statistic_id, i.time, i.value,
                i.unit_of_measure, i.approval_status, i.qualifier, i.last_modified, 'page' AS source, 1 AS prio,
                p.fetched_at, i.page_id, i.pos
            FROM ingest_reading_pages i JOIN reading_pages p ON i.page_id = p.page_id
        )
    )
) WHERE rn = 1
