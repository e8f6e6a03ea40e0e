-- uses: clean_holdings
SELECT * FROM clean_holdings QUALIFY portfolio_date = max(portfolio_date) OVER (PARTITION BY amfi_code)
