-- needs: plan_fetch_batches
SELECT * FROM daily_readings WHERE monitoring_location_id IN (SELECT site_id FROM plan_fetch_batches)
