-- uses: clean_transactions
WITH purchases AS (
    SELECT * FROM clean_transactions WHERE transaction_type <> 'REDEMPTION' AND investor_id IS NOT NULL
), members AS (
    SELECT investor_id, date_trunc('month', min(transaction_date))::DATE AS cohort_month FROM purchases GROUP BY ALL
), sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM members GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, transaction_date)::INTEGER AS months_since,
       count(DISTINCT investor_id) AS investor_count, sum(EXACT(amount_inr))::DOUBLE AS invested_inr,
       investor_count / any_value(cohort_size) AS retention
FROM purchases JOIN members USING (investor_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since
