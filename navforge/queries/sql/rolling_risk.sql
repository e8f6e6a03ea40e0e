-- uses: daily_returns
SELECT amfi_code, date, nav / earlier - 1 AS trailing_return, s * sqrt(252) AS volatility,
       (mean - 0.065e0 / 252) / coalesce(nullif(s, 0), 1e-6) * sqrt(252) AS sharpe_ratio
FROM (
    SELECT *, lag(nav, 252) OVER period AS earlier, avg(daily_return) OVER period AS mean,
           stddev_samp(daily_return) OVER period AS s
    FROM daily_returns
    WINDOW period AS (PARTITION BY amfi_code ORDER BY date ROWS 251 PRECEDING)
)
WHERE earlier IS NOT NULL
