SELECT arrival_no, amfi_code, TRIMMED(h.stock_symbol) AS stock_symbol, TRIMMED(stock_name) AS stock_name,
       TRIMMED(sector) AS sector, NUMBER(weight_pct) AS weight_pct, NUMBER(market_value_cr) AS market_value_cr,
       NUMBER(current_price_inr) AS current_price_inr, VALID_DATE(h.portfolio_date) AS portfolio_date
FROM portfolio_holdings h
WHERE amfi_code IN (SELECT amfi_code FROM fund_master)
  AND TRIMMED(h.stock_symbol) IS NOT NULL AND VALID_DATE(h.portfolio_date) IS NOT NULL
