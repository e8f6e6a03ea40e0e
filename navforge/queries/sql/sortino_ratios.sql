-- uses: clean_fund_master, daily_returns
SELECT amfi_code, scheme_name, fund_house,
       sqrt(avg(least(daily_return - 0.065e0 / 252, 0) ** 2)) * sqrt(252) AS downside_deviation,
       (avg(daily_return) * 252 - 0.065e0) / nullif(downside_deviation, 0) AS sortino_ratio
FROM daily_returns JOIN clean_fund_master USING (amfi_code)
WHERE daily_return IS NOT NULL
GROUP BY amfi_code, scheme_name, fund_house
HAVING count(*) >= 30
