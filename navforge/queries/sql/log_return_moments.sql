-- uses: clean_nav_history
WITH logs AS (
    SELECT amfi_code, ln(nav / lag(nav) OVER (PARTITION BY amfi_code ORDER BY date)) AS r FROM clean_nav_history
), moments AS (
    SELECT amfi_code, count(r) AS return_count, avg(r) AS mean_log_return, stddev_samp(r) AS std_log_return,
           CASE WHEN min(r) < max(r) THEN avg(d ** 3) / avg(d ** 2) ** 1.5 END AS skewness,
           CASE WHEN min(r) < max(r) THEN avg(d ** 4) / avg(d ** 2) ** 2 - 3 END AS excess_kurtosis
    FROM (SELECT *, r - avg(r) OVER (PARTITION BY amfi_code) AS d FROM logs)
    GROUP BY amfi_code
    HAVING count(r) >= 30
)
SELECT *, return_count / 6 * (skewness ** 2 + excess_kurtosis ** 2 / 4) AS jarque_bera,
       jarque_bera > 5.991 AS normal_rejected
FROM moments
