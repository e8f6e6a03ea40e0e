-- uses: clean_transactions
SELECT state, count(*) AS total_transactions, round(sum(EXACT(amount_inr)), 2)::DOUBLE AS total_amount_inr,
       EXACT_MEAN(amount_inr, 2) AS avg_amount_inr
FROM clean_transactions
GROUP BY state
