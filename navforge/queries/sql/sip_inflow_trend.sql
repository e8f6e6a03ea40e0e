-- uses: clean_sip_inflows
SELECT (month || '-01')::DATE AS month_date, sip_inflow_crore, active_sip_accounts_crore, sip_aum_lakh_crore,
       yoy_growth_pct
FROM clean_sip_inflows
