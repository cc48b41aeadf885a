SELECT *,
    coalesce(body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT', false) AS is_json,
    coalesce(body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
             AND json_type(body, '$.features') = 'ARRAY', false) AS has_features
FROM reading_pages
