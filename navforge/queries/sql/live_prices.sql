-- uses: response_records
SELECT amfi_code, nav_date, price AS nav, response_id
FROM (SELECT *, VALID_DATE(iso) AS nav_date, NUMBER(nav) AS price
      FROM (SELECT *, date[7:] || date[3:6] || date[:2] AS iso FROM response_records))
WHERE nav_date IS NOT NULL AND price > 0
QUALIFY row_number() OVER (PARTITION BY amfi_code, nav_date ORDER BY fetched_at DESC, response_id DESC, record_no) = 1
