-- needs: join_stations
SELECT count(DISTINCT monitoring_location_id) AS unique_sites FROM join_stations
