-- needs: _page_features
SELECT batch_no, request_sites, page_id, pos, json_extract_string(f, '$.properties.id') AS id
FROM _page_features
WHERE http_status = 200
