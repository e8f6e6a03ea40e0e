SELECT arrival_no, investor_id, VALID_DATE(t.transaction_date) AS transaction_date, amfi_code,
       CASE WHEN upper(TRIMMED(transaction_type)) IN ('LUMPSUM', 'REDEMPTION')
            THEN upper(TRIMMED(transaction_type)) ELSE 'SIP' END AS transaction_type,
       amount_inr, state, city, city_tier, age_group, gender, NUMBER(annual_income_lakh) AS annual_income_lakh,
       payment_mode, CASE WHEN TRIMMED(kyc_status) = 'Verified' THEN 'Verified' ELSE 'Pending' END AS kyc_status
FROM investor_transactions t
WHERE amfi_code IN (SELECT amfi_code FROM fund_master) AND isfinite(amount_inr) AND amount_inr > 0
  AND VALID_DATE(t.transaction_date) IS NOT NULL
