SELECT amfi_code, scheme_name, fund_house, category, plan,
       NUMBER(return_1yr_pct) AS return_1yr_pct, NUMBER(return_3yr_pct) AS return_3yr_pct,
       NUMBER(return_5yr_pct) AS return_5yr_pct, NUMBER(benchmark_3yr_pct) AS benchmark_3yr_pct,
       NUMBER(alpha) AS alpha, NUMBER(beta) AS beta, NUMBER(sharpe_ratio) AS sharpe_ratio,
       NUMBER(sortino_ratio) AS sortino_ratio, NUMBER(std_dev_ann_pct) AS std_dev_ann_pct,
       NUMBER(max_drawdown_pct) AS max_drawdown_pct, NUMBER(aum_crore) AS aum_crore,
       NUMBER(expense_ratio_pct) AS expense_ratio_pct,
       try_cast(WHOLE(morningstar_rating) AS INTEGER) AS morningstar_rating, risk_grade,
       CASE WHEN NUMBER(s.sharpe_ratio) < 0 THEN 1 ELSE 0 END AS negative_sharpe_flag
FROM scheme_performance s
WHERE amfi_code IN (SELECT amfi_code FROM fund_master)
QUALIFY row_number() OVER (PARTITION BY amfi_code ORDER BY arrival_no) = 1
