-- uses: load_star_schema, top_funds_by_aum, monthly_average_nav, sip_inflow_trend, transactions_by_state
-- uses: low_expense_funds, top_funds_by_return, investment_by_age_group, redemptions_by_city_tier
-- uses: risk_distribution, fund_house_comparison
SELECT report, CASE WHEN status = 'PASS' THEN answer_rows ELSE 0 END AS row_count,
       CASE WHEN status = 'PASS' THEN total END AS control_total
FROM (
    SELECT 'top_funds_by_aum' AS report, 'dim_fund' AS table_name, count(*) AS answer_rows, sum(aum_crore) AS total
    FROM top_funds_by_aum
    UNION ALL SELECT 'monthly_average_nav', 'dim_fund', count(*), sum(avg_nav) FROM monthly_average_nav
    UNION ALL SELECT 'sip_inflow_trend', 'monthly_sip_inflows', count(*), sum(sip_inflow_crore) FROM sip_inflow_trend
    UNION ALL SELECT 'transactions_by_state', 'fact_transactions', count(*), sum(total_amount_inr)
              FROM transactions_by_state
    UNION ALL SELECT 'low_expense_funds', 'dim_fund', count(*), sum(expense_ratio_pct) FROM low_expense_funds
    UNION ALL SELECT 'top_funds_by_return', 'dim_fund', count(*), sum(return_3yr_pct) FROM top_funds_by_return
    UNION ALL SELECT 'investment_by_age_group', 'fact_transactions', count(*), sum(avg_amount_inr)
              FROM investment_by_age_group
    UNION ALL SELECT 'redemptions_by_city_tier', 'fact_transactions', count(*), sum(total_redemption_inr)
              FROM redemptions_by_city_tier
    UNION ALL SELECT 'risk_distribution', 'dim_fund', count(*), sum(avg_expense_ratio_pct) FROM risk_distribution
    UNION ALL SELECT 'fund_house_comparison', 'dim_fund', count(*), sum(aggregated_schemes_aum_crore)
              FROM fund_house_comparison
) JOIN load_star_schema USING (table_name)
