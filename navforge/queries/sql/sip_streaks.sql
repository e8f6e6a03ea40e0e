-- uses: clean_transactions
WITH months AS (
    SELECT investor_id, amfi_code, date_trunc('month', transaction_date)::DATE AS month, count(*) AS instalments,
           sum(amount_inr) AS amount
    FROM clean_transactions WHERE transaction_type = 'SIP' AND investor_id IS NOT NULL GROUP BY ALL
), starts AS (
    SELECT *, CASE WHEN lag(month) OVER (PARTITION BY investor_id, amfi_code ORDER BY month)
                        IS DISTINCT FROM month - INTERVAL 1 MONTH THEN month END AS start
    FROM months
)
SELECT investor_id, amfi_code, first_month, max(month) AS last_month, count(*)::INTEGER AS month_count,
       sum(instalments)::BIGINT AS instalment_count, sum(amount) AS total_inr,
       max(month) = (SELECT date_trunc('month', max(transaction_date)) FROM clean_transactions) AS running
FROM (SELECT *, max(start) OVER (PARTITION BY investor_id, amfi_code ORDER BY month) AS first_month FROM starts)
GROUP BY investor_id, amfi_code, first_month
