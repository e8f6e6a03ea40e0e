-- uses: clean_holdings
WITH held AS (
    SELECT amfi_code, portfolio_date AS held_on, stock_symbol, sum(EXACT(weight_pct)) AS weight,
           if(count(*) FILTER (market_value_cr > 0 AND current_price_inr > 0) = count(*),
              sum(market_value_cr / current_price_inr), NULL) AS shares
    FROM clean_holdings
    GROUP BY amfi_code, portfolio_date, stock_symbol
    HAVING weight > 0
), periods AS (
    SELECT amfi_code, held_on AS portfolio_date,
           lag(held_on) OVER (PARTITION BY amfi_code ORDER BY held_on) AS previous_date
    FROM (SELECT DISTINCT amfi_code, held_on FROM held)
), stocks AS (
    SELECT amfi_code, portfolio_date, previous_date, stock_symbol,
           sum(if(held_on = portfolio_date, weight, 0)) AS later, sum(if(held_on = previous_date, weight, 0)) AS earlier,
           max(shares) FILTER (held_on = portfolio_date) / max(shares) FILTER (held_on = previous_date) AS multiple
    FROM periods JOIN held USING (amfi_code)
    WHERE previous_date IS NOT NULL AND held_on IN (portfolio_date, previous_date)
    GROUP BY ALL
)
SELECT amfi_code, portfolio_date, previous_date,
       count(*) FILTER (earlier = 0) AS new_stocks, count(*) FILTER (later = 0) AS sold_out_stocks,
       sum(greatest(coalesce(later * (1 - 1 / multiple), later - earlier), 0)) AS added_pct,
       sum(greatest(coalesce(earlier * (1 - multiple), earlier - later), 0)) AS dropped_pct,
       least(added_pct, dropped_pct) AS turnover_pct
FROM stocks
GROUP BY amfi_code, portfolio_date, previous_date
