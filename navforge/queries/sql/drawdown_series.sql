-- uses: clean_nav_history
SELECT *, max(nav) OVER (PARTITION BY amfi_code ORDER BY date) AS running_peak, nav / running_peak - 1 AS drawdown
FROM clean_nav_history
