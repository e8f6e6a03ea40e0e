-- uses: raw_row_keys, date_dimension
SELECT dataset AS child_table, arrival_no, 'dim_fund' AS parent_table, amfi_code AS missing_code,
       NULL::DATE AS missing_date
FROM raw_row_keys ANTI JOIN fund_master USING (amfi_code)
WHERE of_funds AND amfi_code IS NOT NULL
UNION ALL
SELECT dataset, arrival_no, 'dim_date', NULL, k.day
FROM raw_row_keys k ANTI JOIN date_dimension d ON k.day = d.date
WHERE k.day IS NOT NULL
