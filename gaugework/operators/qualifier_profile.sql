WITH total AS (SELECT count(*) AS n FROM daily_readings),
codes AS (
    SELECT code, count(*) AS rows FROM (
        SELECT DISTINCT rid, code FROM (
            SELECT row_number() OVER () AS rid, unnest(qualifier) AS code FROM daily_readings
        ) WHERE code IS NOT NULL
    ) GROUP BY 1
    UNION ALL
    SELECT NULL AS code, count(*) AS rows FROM daily_readings
    WHERE qualifier IS NULL OR len(list_filter(qualifier, lambda x: x IS NOT NULL)) = 0
)
SELECT code, rows, round_even(CAST(rows AS DOUBLE) / total.n * 100 * 100, 0) / 100 AS pct FROM codes, total
WHERE rows > 0 OR code IS NOT NULL
