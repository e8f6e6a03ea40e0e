-- uses: clean_fund_master, market_pairs
SELECT amfi_code, scheme_name, fund_house, alpha, beta
FROM clean_fund_master LEFT JOIN (
    SELECT amfi_code, regr_intercept(y, x) * 252 AS alpha, regr_slope(y, x) AS beta
    FROM market_pairs GROUP BY amfi_code HAVING count(*) >= 30 AND min(x) < max(x)
) USING (amfi_code)
WHERE amfi_code IN (SELECT amfi_code FROM clean_nav_history)
