-- uses: clean_transactions
SELECT min(arrival_no) AS first_arrival_no, max(arrival_no) AS last_arrival_no, investor_id, amfi_code,
       transaction_date, transaction_type, amount_inr, count(*) - 1 AS extra_copies
FROM clean_transactions
GROUP BY investor_id, transaction_date, amfi_code, transaction_type, amount_inr, state, city, city_tier, age_group,
         gender, annual_income_lakh, payment_mode, kyc_status
HAVING count(*) > 1
