-- needs: _parsed_raw
SELECT id, monitoring_location_id, parameter_code, statistic_id, time, value, unit_of_measure, approval_status,
    qualifier, last_modified, versions FROM (
    SELECT *, count(DISTINCT last_modified) OVER (PARTITION BY id) AS versions,
        row_number() OVER (PARTITION BY id ORDER BY p_last_modified DESC NULLS LAST, last_modified DESC) AS rn
    FROM _parsed_raw
) WHERE rn = 1
