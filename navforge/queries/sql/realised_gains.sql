-- uses: priced_transactions
WITH RECURSIVE days AS MATERIALIZED (
    SELECT investor_id, amfi_code, transaction_date AS date, nav,
           sum(greatest(units, 0)) AS bought,
           sum(greatest(-units, 0)) AS asked,
           row_number() OVER (PARTITION BY investor_id, amfi_code ORDER BY transaction_date) AS step
    FROM priced_transactions WHERE investor_id IS NOT NULL AND nav IS NOT NULL
    GROUP BY investor_id, amfi_code, transaction_date, nav
), purchases AS MATERIALIZED (
    SELECT *, list(bought) OVER position AS history, count_if(asked > 0) OVER position AS sale_no,
           coalesce(list_sum(array_pop_back(history)), 0) AS first_unit, list_sum(history) AS last_unit
    FROM days WINDOW position AS (PARTITION BY investor_id, amfi_code ORDER BY step)
), sales AS (
    SELECT investor_id, amfi_code, sale_no, date, nav, 0::DOUBLE AS sold_before, least(asked, last_unit) AS sold
    FROM purchases WHERE asked > 0 AND sale_no = 1
    UNION ALL
    SELECT investor_id, amfi_code, p.sale_no, p.date, p.nav, sold, least(sold + asked, last_unit)
    FROM sales s JOIN purchases p USING (investor_id, amfi_code) WHERE asked > 0 AND p.sale_no = s.sale_no + 1
)
SELECT investor_id, amfi_code, p.date AS purchase_date, s.date AS redemption_date,
       least(last_unit, sold) - greatest(first_unit, sold_before) AS units,
       units * p.nav AS cost_inr, units * (s.nav - p.nav) AS gain_inr,
       (s.date - p.date)::INTEGER AS days_held, days_held > 365 AS long_term
FROM purchases p JOIN sales s USING (investor_id, amfi_code)
WHERE units > 1e-12 * last_unit
