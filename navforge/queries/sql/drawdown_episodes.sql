-- uses: drawdown_series
WITH peaks AS (
    SELECT amfi_code, date AS peak_date, lead(date) OVER (PARTITION BY amfi_code ORDER BY date) AS recovery_date
    FROM drawdown_series WHERE nav = running_peak
)
SELECT d.amfi_code, peak_date, first(date ORDER BY nav, date) AS trough_date, recovery_date, min(drawdown) AS depth,
       (coalesce(recovery_date, max(date)) - peak_date)::INTEGER AS days_under_water
FROM drawdown_series d ASOF JOIN peaks p ON d.amfi_code = p.amfi_code AND d.date > p.peak_date
WHERE nav < running_peak
GROUP BY d.amfi_code, peak_date, recovery_date
