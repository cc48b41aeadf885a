-- needs: _parsed_raw
SELECT id, count(DISTINCT last_modified) AS versions, count(*) AS rows,
    min(p_last_modified) AS first_modified, max(p_last_modified) AS last_modified,
    count(DISTINCT coalesce(value, chr(0) || 'null')) > 1 AS value_changed,
    count(DISTINCT coalesce(approval_status, chr(0) || 'null')) > 1 AS status_changed
FROM _parsed_raw
GROUP BY id
HAVING count(DISTINCT last_modified) >= 2
