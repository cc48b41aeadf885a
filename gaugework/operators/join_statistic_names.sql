SELECT r.*, s.statistic_description
FROM daily_readings r
LEFT JOIN (SELECT DISTINCT id, statistic_description FROM statistic_catalog) s
    ON r.statistic_id IS NOT DISTINCT FROM s.id
