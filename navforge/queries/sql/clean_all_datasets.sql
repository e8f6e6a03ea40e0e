-- uses: raw_row_keys, cleaned_row_counts
WITH judged AS (
    SELECT dataset, arrival_no,
           CASE WHEN of_funds AND (amfi_code IN (SELECT amfi_code FROM fund_master)) IS NOT TRUE THEN 'orphans'
                WHEN NOT identified AND dataset <> 'investor_transactions' THEN 'bad_keys'
                WHEN row_key IS NOT NULL AND row_number() OVER (PARTITION BY dataset, row_key ORDER BY arrival_no) > 1
                     THEN 'duplicates'
                WHEN isfinite(measure) IS NOT TRUE THEN 'missing_values'
                WHEN measure <= 0 THEN 'non_positive'
                WHEN NOT identified THEN 'bad_keys'
                ELSE 'kept' END AS verdict
    FROM raw_row_keys
), events AS (
    SELECT dataset, verdict FROM judged
    UNION ALL SELECT dataset, 'in' FROM judged
    UNION ALL SELECT 'monthly_sip_inflows', 'null_growth' FROM clean_sip_inflows WHERE yoy_growth_pct IS NULL
    UNION ALL SELECT 'scheme_performance', 'negative_sharpe' FROM clean_scheme_performance WHERE sharpe_ratio < 0
    UNION ALL SELECT 'scheme_performance', 'expense' FROM clean_scheme_performance
              WHERE expense_ratio_pct NOT BETWEEN 0 AND 5
    UNION ALL SELECT 'investor_transactions', 'kyc' FROM investor_transactions
              WHERE amfi_code IN (SELECT amfi_code FROM fund_master) AND isfinite(amount_inr) AND amount_inr > 0
                AND (TRIMMED(kyc_status) IN ('Verified', 'Pending')) IS NOT TRUE
)
SELECT dataset, count(*) FILTER (verdict = 'in') AS rows_in, row_count AS rows_out,
       count(*) FILTER (verdict = 'orphans') AS orphans, count(*) FILTER (verdict = 'bad_keys') AS bad_keys,
       count(*) FILTER (verdict = 'duplicates') AS duplicates,
       count(*) FILTER (verdict = 'non_positive') AS non_positive,
       count(*) FILTER (verdict = 'missing_values') AS missing_values,
       count(*) FILTER (verdict = 'null_growth') AS null_growth,
       count(*) FILTER (verdict = 'negative_sharpe') AS negative_sharpe,
       count(*) FILTER (verdict = 'expense') AS expense_out_of_range,
       count(*) FILTER (verdict = 'kyc') AS kyc_coerced
FROM cleaned_row_counts LEFT JOIN events USING (dataset)
GROUP BY dataset, row_count
