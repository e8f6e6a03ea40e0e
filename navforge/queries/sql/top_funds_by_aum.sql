-- uses: clean_fund_master, clean_scheme_performance
SELECT amfi_code, f.scheme_name, f.fund_house, aum_crore
FROM clean_scheme_performance JOIN clean_fund_master f USING (amfi_code)
WHERE aum_crore IS NOT NULL
ORDER BY aum_crore DESC, amfi_code LIMIT 5
