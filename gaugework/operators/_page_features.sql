-- needs: _page_json
SELECT page_id, batch_no, page_no, request_sites, fetched_at, http_status, unnest(l) AS f,
    CAST(generate_subscripts(l, 1) - 1 AS INTEGER) AS pos
FROM (SELECT *, json_extract(body, '$.features[*]') AS l FROM _page_json WHERE has_features)
