-- needs: join_stations
SELECT column_name, missing_count,
    CASE WHEN total > 0 THEN round_even(CAST(missing_count AS DOUBLE) / total * 100 * 100, 0) / 100 END AS missing_pct,
    CAST(row_number() OVER (ORDER BY missing_count DESC, column_name) AS INTEGER) AS rank
FROM (
    SELECT c.column_name, c.missing_count, t.total FROM (
        UNPIVOT (
            SELECT count_if(id IS NULL) AS id, count_if(monitoring_location_id IS NULL) AS monitoring_location_id,
                count_if(parameter_code IS NULL) AS parameter_code, count_if(statistic_id IS NULL) AS statistic_id,
                count_if(time IS NULL) AS time, count_if(value IS NULL) AS value,
                count_if(unit_of_measure IS NULL) AS unit_of_measure,
                count_if(approval_status IS NULL) AS approval_status, count_if(qualifier IS NULL) AS qualifier,
                count_if(last_modified IS NULL) AS last_modified, count_if(location_id IS NULL) AS location_id,
                count_if(agency_name IS NULL) AS agency_name,
                count_if(monitoring_location_name IS NULL) AS monitoring_location_name,
                count_if(country_name IS NULL) AS country_name, count_if(state_name IS NULL) AS state_name,
                count_if(county_name IS NULL) AS county_name, count_if(site_type IS NULL) AS site_type
            FROM join_stations
        ) ON COLUMNS(*) INTO NAME column_name VALUE missing_count
    ) c, (SELECT count(*) AS total FROM join_stations) t
)
