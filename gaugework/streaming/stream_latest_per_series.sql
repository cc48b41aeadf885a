-- needs: latest_per_series
SELECT * FROM latest_per_series
