-- uses: live_prices, clean_nav_history
SELECT amfi_code, nav_date, coalesce(l.nav, s.nav) AS nav, s.nav AS previous_nav,
       CASE WHEN s.nav IS NULL THEN 'inserted' WHEN l.nav <> s.nav THEN 'updated' ELSE 'unchanged' END AS outcome
FROM (SELECT * FROM live_prices WHERE amfi_code IN (SELECT amfi_code FROM fund_master)) l
FULL JOIN (SELECT amfi_code, date AS nav_date, nav FROM clean_nav_history) s USING (amfi_code, nav_date)
