-- needs: profile_observations
SELECT CAST(row_number() OVER (ORDER BY zero_value_count DESC, monitoring_location_id) AS INTEGER) AS rank, *
FROM profile_observations
ORDER BY zero_value_count DESC, monitoring_location_id
LIMIT 20
