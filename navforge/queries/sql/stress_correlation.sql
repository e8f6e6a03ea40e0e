-- uses: market_pairs
SELECT amfi_code, regime, count(*) AS pair_count, avg(y) AS mean_return,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS beta
FROM market_pairs JOIN (
    SELECT date, CASE WHEN filled_close < 0.9 * max(filled_close) OVER (ORDER BY date) THEN 'stress' ELSE 'calm' END
                     AS regime
    FROM benchmark_returns WHERE index_name = 'NIFTY100'
) USING (date)
GROUP BY amfi_code, regime
HAVING count(*) >= 30
