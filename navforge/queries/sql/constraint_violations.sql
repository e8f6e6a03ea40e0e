-- uses: raw_row_keys
-- The anchor gives an empty table one row without an arrival_no, so that its rules are still listed.
WITH anchor AS (SELECT 1), nulls AS (
    SELECT 'fund_master' AS dataset, arrival_no,
           MAP {'amfi_code': amfi_code IS NULL, 'fund_house': TRIMMED(fund_house) IS NULL,
                'scheme_name': TRIMMED(scheme_name) IS NULL} AS broken
    FROM fund_master RIGHT JOIN anchor ON true
    UNION ALL SELECT 'nav_history', arrival_no,
           MAP {'amfi_code': amfi_code IS NULL, 'date': VALID_DATE(date) IS NULL, 'nav': isfinite(nav) IS NOT TRUE}
    FROM nav_history RIGHT JOIN anchor ON true
    UNION ALL SELECT 'aum_by_fund_house', arrival_no,
           MAP {'date': VALID_DATE(date) IS NULL, 'fund_house': TRIMMED(fund_house) IS NULL}
    FROM aum_by_fund_house RIGHT JOIN anchor ON true
    UNION ALL SELECT 'monthly_sip_inflows', arrival_no, MAP {'month': VALID_MONTH(month) IS NULL}
    FROM monthly_sip_inflows RIGHT JOIN anchor ON true
    UNION ALL SELECT 'industry_folio_count', arrival_no, MAP {'month': VALID_MONTH(month) IS NULL}
    FROM industry_folio_count RIGHT JOIN anchor ON true
    UNION ALL SELECT 'category_inflows', arrival_no,
           MAP {'month': VALID_MONTH(month) IS NULL, 'category': TRIMMED(category) IS NULL}
    FROM category_inflows RIGHT JOIN anchor ON true
    UNION ALL SELECT 'scheme_performance', arrival_no, MAP {'amfi_code': amfi_code IS NULL}
    FROM scheme_performance RIGHT JOIN anchor ON true
    UNION ALL SELECT 'investor_transactions', arrival_no,
           MAP {'investor_id': investor_id IS NULL, 'transaction_date': VALID_DATE(transaction_date) IS NULL,
                'amfi_code': amfi_code IS NULL, 'transaction_type': TRIMMED(transaction_type) IS NULL,
                'amount_inr': isfinite(amount_inr) IS NOT TRUE}
    FROM investor_transactions RIGHT JOIN anchor ON true
    UNION ALL SELECT 'portfolio_holdings', arrival_no,
           MAP {'amfi_code': amfi_code IS NULL, 'stock_symbol': TRIMMED(stock_symbol) IS NULL,
                'stock_name': TRIMMED(stock_name) IS NULL, 'portfolio_date': VALID_DATE(portfolio_date) IS NULL}
    FROM portfolio_holdings RIGHT JOIN anchor ON true
    UNION ALL SELECT 'benchmark_indices', arrival_no,
           MAP {'date': VALID_DATE(date) IS NULL, 'index_name': TRIMMED(index_name) IS NULL,
                'close_value': NUMBER(close_value) IS NULL}
    FROM benchmark_indices RIGHT JOIN anchor ON true
), checks AS (
    SELECT dataset, arrival_no, unnest(map_keys(broken)) AS rule, unnest(map_values(broken)) AS is_broken FROM nulls
    UNION ALL
    SELECT dataset, arrival_no, 'primary_key',
           row_key IS NOT NULL AND row_number() OVER (PARTITION BY dataset, row_key ORDER BY arrival_no) > 1
    FROM nulls LEFT JOIN raw_row_keys USING (dataset, arrival_no)
    WHERE dataset NOT IN ('investor_transactions', 'portfolio_holdings')
)
SELECT dataset, rule, count(arrival_no) FILTER (is_broken) AS violations,
       min(arrival_no) FILTER (is_broken) AS first_arrival_no
FROM checks
GROUP BY dataset, rule
