-- uses: live_prices
SELECT amfi_code, response_count, rejected_count, nav_date, nav, response_id
FROM (SELECT amfi_code, count(*) AS response_count, count(*) FILTER (status <> 'ok') AS rejected_count
      FROM checked_responses GROUP BY amfi_code)
LEFT JOIN live_prices USING (amfi_code)
QUALIFY row_number() OVER (PARTITION BY amfi_code ORDER BY nav_date DESC) = 1
