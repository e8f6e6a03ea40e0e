-- uses: clean_transactions
SELECT city_tier, count(*) AS redemption_count, round(sum(EXACT(amount_inr)), 2)::DOUBLE AS total_redemption_inr,
       EXACT_MEAN(amount_inr, 2) AS avg_redemption_inr
FROM clean_transactions
WHERE transaction_type = 'REDEMPTION'
GROUP BY city_tier
