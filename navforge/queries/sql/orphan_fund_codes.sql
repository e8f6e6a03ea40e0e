-- uses: raw_row_keys
SELECT dataset, amfi_code, count(*) AS orphan_rows, min(arrival_no) AS first_arrival_no
FROM raw_row_keys ANTI JOIN fund_master USING (amfi_code)
WHERE of_funds
GROUP BY dataset, amfi_code
