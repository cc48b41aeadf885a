-- needs: clean_readings
SELECT * FROM clean_readings
WHERE monitoring_location_name = (
    SELECT properties.monitoring_location_name FROM station_features WHERE properties.id = 'HWB-00000001' LIMIT 1)
  AND parameter_name = 'Discharge'
