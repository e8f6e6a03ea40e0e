-- uses: clean_fund_master, clean_nav_history
SELECT amfi_code, scheme_name, year(date)::INTEGER AS year, month(date)::INTEGER AS month,
       monthname(date) AS month_name, EXACT_MEAN(nav, 4) AS avg_nav
FROM clean_nav_history JOIN clean_fund_master USING (amfi_code)
GROUP BY ALL
