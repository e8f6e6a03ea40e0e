-- uses: clean_fund_master, clean_nav_history, clean_benchmarks
SELECT amfi_code, benchmark, count(active) AS day_count,
       CASE WHEN day_count >= 30 THEN avg(active) * 252 * 100 END AS active_return_pct,
       CASE WHEN day_count >= 30 THEN stddev_samp(active) * sqrt(252) * 100 END AS tracking_error_pct,
       active_return_pct / nullif(tracking_error_pct, 0) AS information_ratio
FROM clean_fund_master LEFT JOIN (
    SELECT amfi_code, (nav / lag(nav) OVER days - 1) - (close_value / lag(close_value) OVER days - 1) AS active
    FROM clean_nav_history p
    JOIN clean_fund_master f USING (amfi_code)
    JOIN clean_benchmarks b ON b.index_name = f.benchmark AND b.date = p.date AND close_value > 0
    WINDOW days AS (PARTITION BY amfi_code ORDER BY p.date)
) USING (amfi_code)
GROUP BY amfi_code, benchmark
