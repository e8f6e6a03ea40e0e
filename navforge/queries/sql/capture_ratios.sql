-- uses: market_pairs
SELECT amfi_code, CASE WHEN x > 0 THEN 'up' ELSE 'down' END AS market_move, count(*) AS day_count,
       avg(y) / avg(x) AS capture_ratio
FROM market_pairs
WHERE x <> 0
GROUP BY amfi_code, market_move
HAVING day_count >= 30
