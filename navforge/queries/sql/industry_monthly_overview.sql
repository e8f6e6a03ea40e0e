-- uses: clean_sip_inflows, clean_category_inflows, clean_folio_counts, clean_aum
WITH months AS (
    SELECT month FROM clean_sip_inflows
    UNION SELECT month FROM clean_category_inflows
    UNION SELECT month FROM clean_folio_counts
    UNION SELECT strftime(date, '%Y-%m') FROM clean_aum
), assets AS (
    SELECT month, fund_house, arg_max(aum_crore, date) AS aum_crore
    FROM months JOIN clean_aum ON strftime(date, '%Y-%m') <= month AND aum_crore IS NOT NULL
    GROUP BY ALL
)
SELECT (month || '-01')::DATE AS month_date,
       (SELECT sip_inflow_crore FROM clean_sip_inflows s WHERE s.month = m.month) AS sip_inflow_crore,
       (SELECT sum(EXACT(c.net_inflow_crore))::DOUBLE FROM clean_category_inflows c WHERE c.month = m.month)
           AS net_inflow_crore,
       (SELECT category FROM clean_category_inflows c WHERE c.month = m.month AND c.net_inflow_crore IS NOT NULL
        ORDER BY c.net_inflow_crore DESC, category LIMIT 1) AS top_category,
       (SELECT arg_max(total_folios_crore, f.month) FROM clean_folio_counts f
        WHERE f.month <= m.month AND total_folios_crore IS NOT NULL) AS total_folios_crore,
       (SELECT sum(aum_crore) FROM assets a WHERE a.month = m.month) AS aum_crore,
       (SELECT count(*) FROM assets a WHERE a.month = m.month) AS house_count
FROM months m
