-- uses: priced_transactions
SELECT investor_id, amfi_code, min(transaction_date) AS first_date,
       coalesce(sum(amount_inr) FILTER (transaction_type <> 'REDEMPTION'), 0) AS invested_inr,
       coalesce(sum(amount_inr) FILTER (transaction_type = 'REDEMPTION'), 0) AS redeemed_inr,
       CASE WHEN sum(units) < 1e-6 THEN 0 ELSE sum(units) END AS units_held,
       units_held * last_nav AS market_value_inr, valued_on
FROM priced_transactions LEFT JOIN (
    SELECT amfi_code, arg_max(nav, date) AS last_nav, max(date) AS valued_on FROM clean_nav_history GROUP BY amfi_code
) USING (amfi_code)
WHERE investor_id IS NOT NULL
GROUP BY investor_id, amfi_code, last_nav, valued_on
