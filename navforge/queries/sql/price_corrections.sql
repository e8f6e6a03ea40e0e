-- uses: clean_nav_history
WITH latest AS (
    SELECT amfi_code, date, count(*) AS row_count,
           last(nav ORDER BY arrival_no) FILTER (isfinite(nav) AND nav > 0) AS corrected_nav
    FROM dated_prices
    GROUP BY amfi_code, date
)
SELECT amfi_code, date, row_count, nav AS kept_nav, corrected_nav, corrected_nav / nav - 1 AS change
FROM latest LEFT JOIN clean_nav_history USING (amfi_code, date)
WHERE nav IS DISTINCT FROM corrected_nav
