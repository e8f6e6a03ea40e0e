-- uses: clean_fund_master
SELECT risk_category, count(*) AS scheme_count, EXACT_MEAN(expense_ratio_pct, 3) AS avg_expense_ratio_pct
FROM clean_fund_master
WHERE risk_category IS NOT NULL
GROUP BY risk_category
