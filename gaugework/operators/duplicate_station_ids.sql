SELECT properties.id AS id, count(*) AS feature_rows,
    CAST(count(DISTINCT properties.monitoring_location_name) AS INTEGER) AS distinct_names,
    coalesce(list_sort(array_agg(DISTINCT properties.monitoring_location_name)
        FILTER (WHERE properties.monitoring_location_name IS NOT NULL)), []) AS names
FROM station_features
WHERE properties.id IS NOT NULL
GROUP BY 1
HAVING count(*) >= 2
