-- needs: parse_readings
SELECT * FROM parse_readings WHERE value IS NOT NULL
