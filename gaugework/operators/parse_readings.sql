-- needs: _parsed_raw
SELECT id, monitoring_location_id, parameter_code, statistic_id, p_time AS time, p_value AS value,
    unit_of_measure, approval_status, qualifier, p_last_modified AS last_modified
FROM _parsed_raw
