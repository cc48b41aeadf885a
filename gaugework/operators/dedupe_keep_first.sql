-- needs: extract_location_ids
SELECT site_id, first_pos, row_number() OVER (ORDER BY first_pos) - 1 AS seq
FROM (SELECT site_id, min(row_pos) AS first_pos FROM extract_location_ids GROUP BY 1)
