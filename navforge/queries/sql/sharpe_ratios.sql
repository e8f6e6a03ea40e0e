-- uses: clean_fund_master, daily_returns
SELECT amfi_code, scheme_name, fund_house, sub_category, avg(daily_return) * 252 AS annualized_return,
       stddev_samp(daily_return) * sqrt(252) AS annualized_volatility,
       (avg(daily_return) - 0.065e0 / 252) / coalesce(nullif(stddev_samp(daily_return), 0), 1e-6) * sqrt(252)
           AS sharpe_ratio
FROM daily_returns JOIN clean_fund_master USING (amfi_code)
GROUP BY ALL
HAVING count(daily_return) >= 30
