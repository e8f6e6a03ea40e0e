-- uses: clean_fund_master, clean_scheme_performance
SELECT amfi_code, f.scheme_name, f.fund_house, return_3yr_pct, return_5yr_pct, morningstar_rating, risk_grade
FROM clean_scheme_performance JOIN clean_fund_master f USING (amfi_code)
WHERE return_3yr_pct IS NOT NULL
ORDER BY return_3yr_pct DESC, amfi_code LIMIT 10
