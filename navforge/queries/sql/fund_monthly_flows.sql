-- uses: clean_transactions, clean_nav_history
WITH flows AS (
    SELECT amfi_code, date_trunc('month', transaction_date)::DATE AS month_date,
           coalesce(sum(EXACT(amount_inr)) FILTER (transaction_type = 'SIP'), 0) AS sip,
           coalesce(sum(EXACT(amount_inr)) FILTER (transaction_type = 'LUMPSUM'), 0) AS lumpsum,
           coalesce(sum(EXACT(amount_inr)) FILTER (transaction_type = 'REDEMPTION'), 0) AS redemption,
           count(DISTINCT investor_id) AS investor_count
    FROM clean_transactions GROUP BY ALL
), closes AS (
    SELECT amfi_code, date_trunc('month', date)::DATE AS month_date, arg_max(nav, date) AS nav
    FROM clean_nav_history GROUP BY ALL
)
SELECT f.amfi_code, f.month_date, sip::DOUBLE AS sip_inr, lumpsum::DOUBLE AS lumpsum_inr,
       redemption::DOUBLE AS redemption_inr, (sip + lumpsum - redemption)::DOUBLE AS net_flow_inr,
       (sum(sip + lumpsum - redemption) OVER (PARTITION BY f.amfi_code ORDER BY f.month_date))::DOUBLE
           AS cumulative_net_inr,
       investor_count, c.nav / earlier.nav - 1 AS month_return
FROM flows f
LEFT JOIN closes c USING (amfi_code, month_date)
LEFT JOIN closes earlier ON earlier.amfi_code = f.amfi_code AND earlier.month_date = f.month_date - INTERVAL 1 MONTH
