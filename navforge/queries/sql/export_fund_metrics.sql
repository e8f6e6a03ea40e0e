-- uses: fund_scorecard, sortino_ratios
SELECT export, amfi_code, metric, round_even(value * scale, 0) / scale AS value
FROM (
    SELECT *, CASE WHEN metric = 'composite_score' THEN 100 ELSE 10000 END AS scale FROM (
        SELECT 'fund_cagr' AS export, amfi_code, metric, value
        FROM fund_cagr UNPIVOT INCLUDE NULLS (value FOR metric IN (cagr_1y, cagr_3y, cagr_5y))
        UNION ALL SELECT 'sharpe_ratios', amfi_code, metric, value FROM sharpe_ratios
        UNPIVOT INCLUDE NULLS (value FOR metric IN (annualized_return, annualized_volatility, sharpe_ratio))
        UNION ALL SELECT 'sortino_ratios', amfi_code, metric, value FROM sortino_ratios
        UNPIVOT INCLUDE NULLS (value FOR metric IN (downside_deviation, sortino_ratio))
        UNION ALL SELECT 'alpha_beta', amfi_code, metric, value FROM alpha_beta
        UNPIVOT INCLUDE NULLS (value FOR metric IN (alpha, beta))
        UNION ALL SELECT 'max_drawdown', amfi_code, 'max_drawdown', d.max_drawdown FROM max_drawdown d
        UNION ALL SELECT 'fund_scorecard', amfi_code, metric, value FROM fund_scorecard UNPIVOT INCLUDE NULLS
        (value FOR metric IN (expense_ratio_pct, cagr_3y, sharpe_ratio, alpha, max_drawdown, composite_score))
    )
)
