-- uses: merge_live_nav, daily_returns
SELECT m.amfi_code, nav_date AS date, m.nav, daily_return AS old_return, m.nav / lag(m.nav) OVER days - 1 AS new_return
FROM merge_live_nav m LEFT JOIN daily_returns r ON r.amfi_code = m.amfi_code AND r.date = m.nav_date
WINDOW days AS (PARTITION BY m.amfi_code ORDER BY nav_date)
QUALIFY outcome <> 'unchanged' OR lag(outcome) OVER days <> 'unchanged'
