-- uses: clean_fund_master, clean_scheme_performance
SELECT f.fund_house, count(DISTINCT amfi_code) AS total_schemes,
       round(sum(EXACT(aum_crore)), 2)::DOUBLE AS aggregated_schemes_aum_crore,
       EXACT_MEAN(return_3yr_pct, 2) AS avg_3yr_return_pct, EXACT_MEAN(p.expense_ratio_pct, 3) AS avg_expense_ratio_pct
FROM clean_scheme_performance p JOIN clean_fund_master f USING (amfi_code)
GROUP BY f.fund_house
