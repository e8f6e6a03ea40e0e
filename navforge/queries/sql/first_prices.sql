-- uses: dated_prices
SELECT * FROM dated_prices
QUALIFY row_number() OVER (PARTITION BY amfi_code, date ORDER BY arrival_no) = 1
