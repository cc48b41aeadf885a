-- needs: clean_readings
SELECT * FROM clean_readings WHERE state_name IN ('New Mexico') AND parameter_code IN ('00071', '00012')
