SELECT 'fund_master' AS dataset, arrival_no, false AS of_funds, amfi_code, NULL::DATE AS day,
       amfi_code IS NOT NULL AS identified, amfi_code::VARCHAR AS row_key, 1::DOUBLE AS measure
FROM fund_master
UNION ALL
SELECT 'nav_history', arrival_no, true, amfi_code, VALID_DATE(date) AS day, day IS NOT NULL,
       amfi_code || '/' || day, nav
FROM nav_history
UNION ALL
SELECT 'aum_by_fund_house', arrival_no, false, NULL, VALID_DATE(date) AS day,
       day || TRIMMED(fund_house) IS NOT NULL, day || TRIMMED(fund_house), 1
FROM aum_by_fund_house
UNION ALL
SELECT 'monthly_sip_inflows', arrival_no, false, NULL, (VALID_MONTH(month) || '-01')::DATE AS day,
       day IS NOT NULL, day::VARCHAR, 1
FROM monthly_sip_inflows
UNION ALL
SELECT 'category_inflows', arrival_no, false, NULL, (VALID_MONTH(month) || '-01')::DATE AS day,
       day || TRIMMED(category) IS NOT NULL, day || TRIMMED(category), 1
FROM category_inflows
UNION ALL
SELECT 'industry_folio_count', arrival_no, false, NULL, (VALID_MONTH(month) || '-01')::DATE AS day,
       day IS NOT NULL, day::VARCHAR, 1
FROM industry_folio_count
UNION ALL
SELECT 'scheme_performance', arrival_no, true, amfi_code, NULL, true, amfi_code::VARCHAR, 1
FROM scheme_performance
UNION ALL
SELECT 'investor_transactions', arrival_no, true, amfi_code, VALID_DATE(transaction_date) AS day,
       day IS NOT NULL, NULL, amount_inr
FROM investor_transactions
UNION ALL
SELECT 'portfolio_holdings', arrival_no, true, amfi_code, VALID_DATE(portfolio_date) AS day,
       day || TRIMMED(stock_symbol) IS NOT NULL, NULL, 1
FROM portfolio_holdings
UNION ALL
SELECT 'benchmark_indices', arrival_no, false, NULL, VALID_DATE(date) AS day,
       day || TRIMMED(index_name) IS NOT NULL, day || TRIMMED(index_name), 1
FROM benchmark_indices
