-- uses: clean_fund_master
SELECT amfi_code,
       CASE WHEN category = 'Debt' THEN 'Debt'
            WHEN sub_category IN ('Large Cap', 'Mid Cap', 'Small Cap') THEN sub_category
            WHEN contains(category, 'Hybrid') OR contains(sub_category, 'Hybrid') THEN 'Hybrid'
            ELSE 'Equity (Other)' END AS perf_cat
FROM clean_fund_master
