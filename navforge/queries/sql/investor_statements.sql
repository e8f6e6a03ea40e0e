-- uses: priced_transactions, clean_fund_master
WITH trades AS MATERIALIZED (
    SELECT *, date_trunc('month', transaction_date)::DATE AS month_date
    FROM priced_transactions WHERE investor_id IS NOT NULL
), latest AS (
    SELECT last_day(greatest((SELECT max(transaction_date) FROM trades), max(date))) AS day FROM clean_nav_history
), months AS (
    SELECT investor_id, unnest(generate_series(min(month_date), (FROM latest), INTERVAL 1 MONTH))::DATE AS month_date
    FROM trades GROUP BY investor_id
), balances AS (
    SELECT investor_id, amfi_code, transaction_date,
           list_sum(list(sum(round(units)) + sum(units - round(units))) OVER position) AS held,
           coalesce(lead(transaction_date) OVER position - 1, (FROM latest)) AS until
    FROM trades GROUP BY investor_id, amfi_code, transaction_date
    WINDOW position AS (PARTITION BY investor_id, amfi_code ORDER BY transaction_date)
), days AS (
    SELECT investor_id, amfi_code, held, unnest(generate_series(transaction_date, until, INTERVAL 1 DAY))::DATE AS date
    FROM balances WHERE held >= 1e-6
), valued AS (
    SELECT investor_id, date_trunc('month', date)::DATE AS month_date,
           sum(round(held * coalesce(nav, first_nav))) FILTER (date = last_day(date))
           + sum(held * coalesce(nav, first_nav) - round(held * coalesce(nav, first_nav)))
             FILTER (date = last_day(date)) AS closing,
           sum(held * coalesce(nav, first_nav) * expense_ratio_pct / 36500) AS fees
    FROM days ASOF LEFT JOIN clean_nav_history USING (amfi_code, date)
    JOIN (SELECT amfi_code, arg_min(nav, date) AS first_nav FROM clean_nav_history GROUP BY ALL) USING (amfi_code)
    JOIN clean_fund_master USING (amfi_code)
    GROUP BY ALL
), flows AS (
    SELECT investor_id, month_date,
           sum(round(amount_inr)) FILTER (units > 0)
           + sum(amount_inr - round(amount_inr)) FILTER (units > 0) AS invested,
           sum(round(amount_inr)) FILTER (units < 0)
           + sum(amount_inr - round(amount_inr)) FILTER (units < 0) AS redeemed,
           count(*) - count(units) AS unpriced
    FROM trades GROUP BY ALL
), figures AS (
    SELECT investor_id, month_date,
           coalesce(lag(closing) OVER (PARTITION BY investor_id ORDER BY month_date), 0) AS opening_inr,
           coalesce(invested, 0) AS invested_inr, coalesce(redeemed, 0) AS redeemed_inr,
           coalesce(closing, 0) - opening_inr - invested_inr + redeemed_inr AS gain_inr,
           coalesce(fees, 0) AS fees_inr, coalesce(closing, 0) AS closing_inr, coalesce(unpriced, 0) AS unpriced_count
    FROM months LEFT JOIN valued USING (investor_id, month_date) LEFT JOIN flows USING (investor_id, month_date)
)
SELECT * REPLACE (if(abs(gain_inr) < 1e-4, 0, gain_inr) AS gain_inr) FROM figures
