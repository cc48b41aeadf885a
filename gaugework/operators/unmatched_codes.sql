SELECT 'parameter' AS kind, parameter_code AS code, count(*) AS rows
FROM daily_readings r
WHERE NOT EXISTS (SELECT 1 FROM parameter_catalog p WHERE p.id = r.parameter_code)
GROUP BY 2
UNION ALL
SELECT 'statistic' AS kind, statistic_id AS code, count(*) AS rows
FROM daily_readings r
WHERE NOT EXISTS (SELECT 1 FROM statistic_catalog s WHERE s.id = r.statistic_id)
GROUP BY 2
