SELECT amfi_code, TRIMMED(fund_house) AS fund_house, TRIMMED(scheme_name) AS scheme_name,
       TRIMMED(category) AS category, TRIMMED(sub_category) AS sub_category, TRIMMED(plan) AS plan,
       VALID_DATE(launched) AS launch_date, TRIMMED(benchmark) AS benchmark,
       NUMBER(expense_ratio_pct) AS expense_ratio_pct, NUMBER(exit_load_pct) AS exit_load_pct,
       NUMBER(min_sip_amount) AS min_sip_amount, NUMBER(min_lumpsum_amount) AS min_lumpsum_amount,
       TRIMMED(fund_manager) AS fund_manager, TRIMMED(risk_category) AS risk_category,
       TRIMMED(sebi_category_code) AS sebi_category_code
FROM (SELECT *, TRIMMED(launch_date) AS launched FROM fund_master)
WHERE amfi_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY amfi_code ORDER BY arrival_no) = 1
