SELECT row_pos, coalesce(nullif(properties.id, ''), nullif(feature_id, '')) AS site_id,
    (nullif(properties.id, '') IS NULL AND nullif(feature_id, '') IS NOT NULL) AS from_feature
FROM (SELECT *, row_number() OVER () - 1 AS row_pos FROM station_features)
WHERE coalesce(nullif(properties.id, ''), nullif(feature_id, '')) IS NOT NULL
