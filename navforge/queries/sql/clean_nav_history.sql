-- uses: first_prices
SELECT amfi_code, date, nav FROM first_prices WHERE isfinite(nav) AND nav > 0
