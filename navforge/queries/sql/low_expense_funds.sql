-- uses: clean_fund_master
SELECT amfi_code, scheme_name, fund_house, category, plan, expense_ratio_pct
FROM clean_fund_master
WHERE expense_ratio_pct < 1
