-- uses: clean_transactions
SELECT amfi_code, transaction_date, transaction_count, inflow::DOUBLE AS inflow_inr, outflow::DOUBLE AS outflow_inr,
       (inflow - outflow)::DOUBLE AS net_flow_inr
FROM (
    SELECT amfi_code, transaction_date, count(*) AS transaction_count,
           coalesce(sum(EXACT(amount_inr)) FILTER (transaction_type <> 'REDEMPTION'), 0) AS inflow,
           coalesce(sum(EXACT(amount_inr)) FILTER (transaction_type = 'REDEMPTION'), 0) AS outflow
    FROM clean_transactions GROUP BY ALL
)
