-- uses: clean_holdings
WITH held AS (
    SELECT amfi_code, portfolio_date, sum(EXACT(weight_pct))::DOUBLE AS weight
    FROM clean_holdings
    GROUP BY amfi_code, portfolio_date, stock_symbol
    HAVING weight > 0
)
SELECT amfi_code, portfolio_date, count(*) AS stock_count, max(weight) AS largest_weight_pct,
       list_sum(max(weight, 10)) AS top_weight_pct, pow(sum(weight), 2) / sum(pow(weight, 2)) AS effective_stocks
FROM held
GROUP BY amfi_code, portfolio_date
