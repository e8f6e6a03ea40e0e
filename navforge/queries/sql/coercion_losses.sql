-- The anchor gives an empty table one row without an arrival_no, so that its columns are still listed.
WITH anchor AS (SELECT 1), numbers AS (
    SELECT 'fund_master' AS dataset, arrival_no, column_name, text
    FROM (SELECT t.* FROM fund_master t RIGHT JOIN anchor ON true)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        launch_date, expense_ratio_pct, exit_load_pct, min_sip_amount, min_lumpsum_amount))
    UNION ALL
    SELECT 'nav_history' AS dataset, arrival_no, column_name, text
    FROM (SELECT t.* FROM nav_history t RIGHT JOIN anchor ON true)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (date))
    UNION ALL
    SELECT 'aum_by_fund_house' AS dataset, arrival_no, column_name, text
    FROM (SELECT t.* FROM aum_by_fund_house t RIGHT JOIN anchor ON true)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (date, aum_lakh_crore, aum_crore, num_schemes))
    UNION ALL
    SELECT 'monthly_sip_inflows' AS dataset, arrival_no, column_name, text
    FROM (SELECT t.* FROM monthly_sip_inflows t RIGHT JOIN anchor ON true)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (arrival_no))))
    UNION ALL
    SELECT 'category_inflows' AS dataset, arrival_no, column_name, text
    FROM (SELECT t.* FROM category_inflows t RIGHT JOIN anchor ON true)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (month, net_inflow_crore))
    UNION ALL
    SELECT 'industry_folio_count' AS dataset, arrival_no, column_name, text
    FROM (SELECT t.* FROM industry_folio_count t RIGHT JOIN anchor ON true)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (arrival_no))))
    UNION ALL
    SELECT 'scheme_performance' AS dataset, arrival_no, column_name, text
    FROM (SELECT t.* FROM scheme_performance t RIGHT JOIN anchor ON true)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        COLUMNS(* EXCLUDE (arrival_no, amfi_code, scheme_name, fund_house, category, plan, risk_grade))))
    UNION ALL
    SELECT 'investor_transactions' AS dataset, arrival_no, column_name, text
    FROM (SELECT t.* FROM investor_transactions t RIGHT JOIN anchor ON true)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (transaction_date, annual_income_lakh))
    UNION ALL
    SELECT 'portfolio_holdings' AS dataset, arrival_no, column_name, text
    FROM (SELECT t.* FROM portfolio_holdings t RIGHT JOIN anchor ON true)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (weight_pct, market_value_cr, current_price_inr, portfolio_date))
    UNION ALL
    SELECT 'benchmark_indices' AS dataset, arrival_no, column_name, text
    FROM (SELECT t.* FROM benchmark_indices t RIGHT JOIN anchor ON true)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (date, close_value))
), judged AS (
    SELECT dataset, arrival_no, column_name, trimmed IS NULL AS is_missing,
           CASE WHEN column_name = 'launch_date' THEN VALID_DATE(trimmed) IS NOT NULL
                WHEN column_name LIKE '%date' THEN VALID_DATE(text) IS NOT NULL
                WHEN column_name = 'month' THEN VALID_MONTH(text) IS NOT NULL
                WHEN column_name IN ('num_schemes', 'morningstar_rating')
                    THEN try_cast(WHOLE(text) AS INTEGER) IS NOT NULL
                ELSE NUMBER(text) IS NOT NULL END AS is_read
    FROM (SELECT *, TRIMMED(text) AS trimmed FROM numbers)
)
SELECT dataset, column_name, count(arrival_no) FILTER (is_missing) AS missing_count,
       count(*) FILTER (is_read) AS parsed_count,
       count(*) FILTER (NOT is_missing AND NOT is_read) AS lost_count
FROM judged
GROUP BY dataset, column_name
