SELECT period AS month, NUMBER(sip_inflow_crore) AS sip_inflow_crore,
       NUMBER(active_sip_accounts_crore) AS active_sip_accounts_crore,
       NUMBER(new_sip_accounts_lakh) AS new_sip_accounts_lakh, NUMBER(sip_aum_lakh_crore) AS sip_aum_lakh_crore,
       NUMBER(yoy_growth_pct) AS yoy_growth_pct
FROM (SELECT *, VALID_MONTH(month) AS period FROM monthly_sip_inflows)
WHERE period IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY period ORDER BY arrival_no) = 1
