-- uses: clean_transactions
SELECT grouping(year, state, city_tier, age_group, transaction_type)::INTEGER AS rolled_up,
       year, state, city_tier, age_group, transaction_type, count(*) AS transaction_count,
       count(DISTINCT investor_id) AS investor_count, sum(amount_inr) AS total_amount_inr
FROM (SELECT *, year(transaction_date)::INTEGER AS year FROM clean_transactions)
GROUP BY CUBE (year, state, city_tier, age_group, transaction_type)
HAVING count(*) > 0
