-- needs: paired_series
SELECT site, count(*) AS n_pairs,
    CASE WHEN count(*) >= 2 AND min(param1_value) < max(param1_value) AND min(param2_value) < max(param2_value)
         THEN corr(param1_value, param2_value) END AS pearson_r
FROM paired_series
GROUP BY 1
