-- uses: response_records
SELECT amfi_code, response_id, record_no, date, nav
FROM response_records
QUALIFY rank() OVER (PARTITION BY amfi_code ORDER BY fetched_at DESC, response_id DESC) = 1
