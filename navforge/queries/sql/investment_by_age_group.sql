-- uses: clean_transactions
SELECT age_group, count(*) AS transaction_count, round(sum(EXACT(amount_inr)), 2)::DOUBLE AS total_amount_inr,
       EXACT_MEAN(amount_inr, 2) AS avg_amount_inr
FROM clean_transactions
GROUP BY age_group
