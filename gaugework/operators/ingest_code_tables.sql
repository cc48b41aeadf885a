SELECT DISTINCT 'parameter' AS kind, id AS code, parameter_name AS label FROM parameter_catalog
UNION ALL
SELECT DISTINCT 'statistic' AS kind, id AS code, statistic_description AS label FROM statistic_catalog
