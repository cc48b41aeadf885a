-- needs: clean_readings
SELECT monitoring_location_id, parameter_code, count_if(approval_status = 'Approved') AS approved,
    count_if(approval_status = 'Provisional') AS provisional,
    count(*) - count_if(approval_status = 'Approved') - count_if(approval_status = 'Provisional') AS other,
    count(*) AS rows
FROM clean_readings
GROUP BY 1, 2
