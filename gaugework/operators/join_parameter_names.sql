SELECT r.*, p.parameter_name
FROM daily_readings r
LEFT JOIN (SELECT DISTINCT id, parameter_name FROM parameter_catalog) p
    ON r.parameter_code IS NOT DISTINCT FROM p.id
