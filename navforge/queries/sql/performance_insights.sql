-- uses: performance_analytics, category_median_cagr
WITH candidates AS (
    SELECT finding, amfi_code, scheme_name AS subject, value,
           CASE WHEN finding = 'composite_score' THEN grade END AS grade
    FROM performance_analytics UNPIVOT (value FOR finding IN
        (cagr_3y, sharpe_ratio, sortino_ratio, max_drawdown, alpha, beta, composite_score, tracking_error_pct))
    UNION ALL
    SELECT 'best_category', NULL, perf_cat, median_cagr, NULL FROM category_median_cagr
    WHERE period = '3Y' AND median_cagr IS NOT NULL
    UNION ALL
    SELECT 'a_plus_funds', NULL, NULL, count(*), NULL FROM fund_scorecard WHERE grade = 'A+'
)
SELECT finding, amfi_code, subject,
       value * CASE WHEN finding IN ('cagr_3y', 'max_drawdown', 'alpha', 'best_category') THEN 100 ELSE 1 END AS value,
       grade
FROM (SELECT unnest(['cagr_3y', 'sharpe_ratio', 'sortino_ratio', 'max_drawdown', 'alpha', 'beta', 'composite_score',
                     'tracking_error_pct', 'best_category', 'a_plus_funds']) AS finding)
LEFT JOIN candidates c USING (finding)
QUALIFY row_number() OVER (
    PARTITION BY finding
    ORDER BY CASE WHEN finding = 'tracking_error_pct' THEN c.value ELSE -c.value END, amfi_code, subject) = 1
