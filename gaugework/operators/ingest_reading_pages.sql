-- needs: _page_features
SELECT page_id, pos, json_extract_string(f, '$.id') AS feature_id,
    json_extract_string(f, '$.properties.id') AS id,
    json_extract_string(f, '$.properties.monitoring_location_id') AS monitoring_location_id,
    json_extract_string(f, '$.properties.parameter_code') AS parameter_code,
    json_extract_string(f, '$.properties.statistic_id') AS statistic_id,
    json_extract_string(f, '$.properties.time') AS time,
    json_extract_string(f, '$.properties.value') AS value,
    json_extract_string(f, '$.properties.unit_of_measure') AS unit_of_measure,
    json_extract_string(f, '$.properties.approval_status') AS approval_status,
    from_json(json_extract(f, '$.properties.qualifier'), '["VARCHAR"]') AS qualifier,
    json_extract_string(f, '$.properties.last_modified') AS last_modified
FROM _page_features
WHERE http_status = 200
