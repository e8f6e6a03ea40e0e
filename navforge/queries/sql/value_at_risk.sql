-- uses: daily_returns
WITH ranked AS (
    SELECT amfi_code, daily_return AS r, row_number() OVER (fund ORDER BY daily_return) AS place,
           count(*) OVER fund AS n, avg(daily_return) OVER fund AS mean, stddev_samp(daily_return) OVER fund AS s
    FROM daily_returns
    WHERE daily_return IS NOT NULL
    WINDOW fund AS (PARTITION BY amfi_code)
)
SELECT amfi_code, tail_pct, -max(r) FILTER (place <= ceil(n * tail_pct / 100)) AS historical_var,
       -avg(r) FILTER (place <= ceil(n * tail_pct / 100)) AS expected_shortfall, max(z * s - mean) AS normal_var,
       count(*) FILTER (r < mean - z * s) AS normal_breaches
FROM (SELECT *, unnest([5, 1]) AS tail_pct, unnest([1.644854e0, 2.326348e0]) AS z FROM ranked WHERE n >= 30)
GROUP BY amfi_code, tail_pct
