-- uses: fund_cagr, sharpe_ratios, alpha_beta, max_drawdown
WITH filled AS (
    SELECT amfi_code, f.scheme_name, f.fund_house, f.category, f.sub_category,
           coalesce(expense_ratio_pct, median(expense_ratio_pct) OVER ()) AS expense_ratio_pct,
           coalesce(cagr_3y, median(cagr_3y) OVER ()) AS cagr_3y,
           coalesce(sharpe_ratio, median(sharpe_ratio) OVER ()) AS sharpe_ratio,
           coalesce(alpha, median(alpha) OVER ()) AS alpha,
           coalesce(d.max_drawdown, median(d.max_drawdown) OVER ()) AS max_drawdown
    FROM clean_fund_master f
    LEFT JOIN fund_cagr USING (amfi_code) LEFT JOIN sharpe_ratios USING (amfi_code)
    LEFT JOIN alpha_beta USING (amfi_code) LEFT JOIN max_drawdown d USING (amfi_code)
), scored AS (
    SELECT *, CASE WHEN expense_ratio_pct + cagr_3y + sharpe_ratio + alpha + max_drawdown IS NOT NULL THEN (
          0.30e0 * ((rank() OVER growth + count(*) OVER growth) / 2 / count(*) OVER ())
        + 0.25e0 * ((rank() OVER sharpe + count(*) OVER sharpe) / 2 / count(*) OVER ())
        + 0.20e0 * ((rank() OVER excess + count(*) OVER excess) / 2 / count(*) OVER ())
        + 0.15e0 * ((rank() OVER thrift + count(*) OVER thrift) / 2 / count(*) OVER ())
        + 0.10e0 * ((rank() OVER safety + count(*) OVER safety) / 2 / count(*) OVER ())) * 100 END AS composite_score
    FROM filled
    WINDOW growth AS (ORDER BY cagr_3y), sharpe AS (ORDER BY sharpe_ratio), excess AS (ORDER BY alpha),
           thrift AS (ORDER BY expense_ratio_pct DESC), safety AS (ORDER BY max_drawdown)
)
SELECT *, CASE WHEN composite_score >= 90 THEN 'A+' WHEN composite_score >= 80 THEN 'A'
               WHEN composite_score >= 70 THEN 'B+' WHEN composite_score >= 60 THEN 'B' ELSE 'C' END AS grade
FROM scored
