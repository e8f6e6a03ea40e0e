-- uses: first_prices
SELECT amfi_code, date, nav, arrival_no FROM first_prices WHERE isfinite(nav) AND nav > 0
