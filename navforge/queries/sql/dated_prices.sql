SELECT * FROM (SELECT amfi_code, VALID_DATE(date) AS date, nav, arrival_no FROM nav_history)
WHERE date IS NOT NULL AND amfi_code IN (SELECT amfi_code FROM fund_master)
