-- uses: clean_nav_history, clean_aum, clean_sip_inflows, clean_category_inflows, clean_folio_counts
-- uses: clean_transactions, clean_holdings, clean_benchmarks
SELECT date, year(date)::INTEGER AS year, quarter(date)::INTEGER AS quarter, month(date)::INTEGER AS month,
       day(date)::INTEGER AS day, (isodow(date) - 1)::INTEGER AS day_of_week,
       (isodow(date) > 5)::INTEGER AS is_weekend, monthname(date) AS month_name
FROM (
    SELECT date FROM clean_nav_history
    UNION SELECT date FROM clean_aum
    UNION SELECT date FROM clean_benchmarks
    UNION SELECT transaction_date FROM clean_transactions
    UNION SELECT portfolio_date FROM clean_holdings
    UNION SELECT (month || '-01')::DATE FROM clean_sip_inflows
    UNION SELECT (month || '-01')::DATE FROM clean_category_inflows
    UNION SELECT (month || '-01')::DATE FROM clean_folio_counts
)
