-- needs: clean_readings
SELECT * FROM clean_readings
WHERE time BETWEEN TIMESTAMP '2025-09-30 00:00:00' - INTERVAL 90 DAY AND TIMESTAMP '2025-09-30 00:00:00'
