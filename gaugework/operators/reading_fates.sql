-- needs: clean_readings, latest_revision, _parsed_raw
SELECT f.monitoring_location_id, fate, count(*) AS readings,
    CAST(sum(CASE WHEN fate = 'summarised' THEN c.n / f.copies ELSE 0 END) AS BIGINT) AS observations
FROM (
    SELECT r.*,
        CASE WHEN r.copy > 1 THEN 'repeat' WHEN r.last_modified <> l.last_modified THEN 'superseded' WHEN r.value IS NULL THEN 'missing'
            WHEN r.p_value IS NULL THEN 'unreadable'
            WHEN NOT EXISTS (SELECT 1 FROM station_features s WHERE s.properties.id = r.monitoring_location_id
                             AND s.properties.monitoring_location_name IS NOT NULL) THEN 'unnamed station'
            WHEN NOT EXISTS (SELECT 1 FROM parameter_catalog p WHERE p.id = r.parameter_code AND p.parameter_name IS NOT NULL)
                THEN 'unnamed parameter'
            ELSE 'summarised' END AS fate
    FROM (SELECT *, row_number() OVER (PARTITION BY id, last_modified) AS copy,
              count(*) OVER (PARTITION BY id, p_last_modified) AS copies FROM _parsed_raw) r
    JOIN latest_revision l USING (id)
) f
LEFT JOIN (
    SELECT id, last_modified, count(*) AS n FROM clean_readings
    WHERE monitoring_location_name IS NOT NULL AND parameter_name IS NOT NULL GROUP BY 1, 2
) c ON c.id = f.id AND c.last_modified IS NOT DISTINCT FROM f.p_last_modified
GROUP BY 1, 2
