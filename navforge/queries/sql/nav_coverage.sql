-- uses: clean_fund_master, clean_nav_history
SELECT amfi_code, count(nav) AS price_count, min(date) AS first_date, max(date) AS last_date,
       arg_max(nav, date) AS last_nav, max(gap)::INTEGER AS longest_gap_days,
       ((SELECT max(date) FROM clean_nav_history) - max(date))::INTEGER AS stale_days,
       count(nav) >= 31 AS enough_history
FROM clean_fund_master LEFT JOIN (
    SELECT *, date - lag(date) OVER (PARTITION BY amfi_code ORDER BY date) AS gap FROM clean_nav_history
) USING (amfi_code)
GROUP BY amfi_code
