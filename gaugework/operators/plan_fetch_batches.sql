-- needs: dedupe_keep_first
SELECT d.site_id, d.seq, d.batch_no, b.batch_sites,
    '2025-07-03T00:00:00Z/2025-10-01T00:00:00Z' AS time_range
FROM (SELECT site_id, seq, CAST(floor(seq / 25) AS BIGINT) AS batch_no FROM dedupe_keep_first) d
JOIN (SELECT CAST(floor(seq / 25) AS BIGINT) AS batch_no, string_agg(site_id, ',' ORDER BY seq) AS batch_sites
      FROM dedupe_keep_first GROUP BY 1) b ON d.batch_no = b.batch_no
