-- uses: dated_prices
WITH accepted AS (
    SELECT * FROM dated_prices
    WHERE isfinite(nav) AND nav > 0
    QUALIFY (date > max(date) OVER (PARTITION BY amfi_code ORDER BY arrival_no
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) IS NOT FALSE
), peaked AS (
    SELECT *, min(date) OVER (PARTITION BY amfi_code, peak) AS peak_date
    FROM (SELECT *, max(nav) OVER (PARTITION BY amfi_code ORDER BY date) AS peak FROM accepted)
)
SELECT amfi_code, peak_date, level_pct, date AS alert_date, arrival_no, nav / peak - 1 AS drawdown
FROM (SELECT *, unnest([10, 20]) AS level_pct, unnest([0.9e0, 0.8e0]) AS share FROM peaked)
WHERE nav < share * peak
QUALIFY row_number() OVER (PARTITION BY amfi_code, peak_date, level_pct ORDER BY date) = 1
