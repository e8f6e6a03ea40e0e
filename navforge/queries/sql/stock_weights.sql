-- uses: latest_holdings
SELECT amfi_code, stock_symbol, sum(EXACT(weight_pct)) AS weight
FROM latest_holdings
GROUP BY amfi_code, stock_symbol
HAVING weight > 0
