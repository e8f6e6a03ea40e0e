-- uses: clean_fund_master, clean_nav_history, clean_aum, clean_sip_inflows, clean_category_inflows
-- uses: clean_folio_counts, clean_scheme_performance, clean_transactions, clean_holdings, clean_benchmarks
SELECT 'fund_master' AS dataset, 'dim_fund' AS table_name, false AS of_funds, count(*) AS row_count,
       count(fund_house || scheme_name) AS complete_rows
FROM clean_fund_master
UNION ALL SELECT 'nav_history', 'fact_nav', true, count(*), count(*) FROM clean_nav_history
UNION ALL SELECT 'aum_by_fund_house', 'fact_aum', false, count(*), count(*) FROM clean_aum
UNION ALL SELECT 'monthly_sip_inflows', 'monthly_sip_inflows', false, count(*), count(*) FROM clean_sip_inflows
UNION ALL SELECT 'category_inflows', 'category_inflows', false, count(*), count(*) FROM clean_category_inflows
UNION ALL SELECT 'industry_folio_count', 'industry_folio_count', false, count(*), count(*) FROM clean_folio_counts
UNION ALL SELECT 'scheme_performance', 'fact_performance', true, count(*), count(*) FROM clean_scheme_performance
UNION ALL SELECT 'investor_transactions', 'fact_transactions', true, count(*), count(investor_id)
    FROM clean_transactions
UNION ALL SELECT 'portfolio_holdings', 'portfolio_holdings', true, count(*), count(stock_name) FROM clean_holdings
UNION ALL SELECT 'benchmark_indices', 'benchmark_indices', false, count(*), count(close_value) FROM clean_benchmarks
