-- uses: clean_scheme_performance, graded_metrics
WITH vendor AS (
    SELECT amfi_code, figure, supplied
    FROM clean_scheme_performance UNPIVOT (supplied FOR figure IN (
        return_1yr_pct, return_3yr_pct, return_5yr_pct, alpha, beta, sharpe_ratio, sortino_ratio,
        std_dev_ann_pct, max_drawdown_pct))
), own AS (
    SELECT * FROM (
        SELECT amfi_code, cagr_1y * 100 AS return_1yr_pct, cagr_3y * 100 AS return_3yr_pct,
               cagr_5y * 100 AS return_5yr_pct, alpha * 100 AS alpha, beta, sharpe_ratio, sortino_ratio,
               annualized_volatility * 100 AS std_dev_ann_pct, max_drawdown * 100 AS max_drawdown_pct
        FROM graded_metrics
    ) UNPIVOT (computed FOR figure IN (COLUMNS(* EXCLUDE (amfi_code))))
)
SELECT amfi_code, figure, supplied, computed, supplied - computed AS gap
FROM vendor JOIN own USING (amfi_code, figure)
