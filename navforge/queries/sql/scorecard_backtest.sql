-- uses: clean_fund_master, drawdown_series, market_pairs
WITH ends AS (
    SELECT amfi_code, (last_day(date) + 1) AS month_date, max(date) AS last_date, arg_max(nav, date) AS last_nav,
           (last_date - INTERVAL 3 YEAR)::DATE AS target
    FROM clean_nav_history GROUP BY amfi_code, month_date
), metrics AS (
    SELECT month_date, amfi_code, -any_value(expense_ratio_pct) AS thrift,
           (last_date - first(date ORDER BY abs(date - target), date)) / 365.25e0 AS years,
           CASE WHEN years > 0.1 THEN pow(last_nav / first(nav ORDER BY abs(date - target), date), 1 / years) - 1 END
               AS growth,
           CASE WHEN count(daily_return) >= 30 THEN (avg(daily_return) - 0.065e0 / 252)
                / coalesce(nullif(stddev_samp(daily_return), 0), 1e-6) * sqrt(252) END AS sharpe,
           CASE WHEN count(x) >= 30 AND min(x) < max(x) THEN regr_intercept(y, x) * 252 END AS excess,
           CASE WHEN count(*) >= 2 THEN min(drawdown) END AS safety
    FROM ends JOIN clean_fund_master USING (amfi_code) JOIN daily_returns USING (amfi_code)
    JOIN drawdown_series USING (amfi_code, date, nav) LEFT JOIN market_pairs USING (amfi_code, date)
    WHERE date <= last_date
    GROUP BY month_date, amfi_code, last_date, last_nav
), filled AS (
    SELECT month_date, amfi_code, metric, coalesce(value, median(value) OVER (PARTITION BY month_date, metric)) AS value
    FROM metrics UNPIVOT INCLUDE NULLS (value FOR metric IN (growth, sharpe, excess, thrift, safety))
), ranked AS (
    SELECT *, CASE WHEN value IS NOT NULL THEN
              (rank() OVER contest + count(*) OVER contest) / 2 / count(*) OVER (PARTITION BY month_date, metric)
              END AS p
    FROM filled WINDOW contest AS (PARTITION BY month_date, metric ORDER BY value)
), graded AS (
    SELECT month_date, amfi_code,
           (0.30e0 * max(p) FILTER (metric = 'growth') + 0.25e0 * max(p) FILTER (metric = 'sharpe')
            + 0.20e0 * max(p) FILTER (metric = 'excess') + 0.15e0 * max(p) FILTER (metric = 'thrift')
            + 0.10e0 * max(p) FILTER (metric = 'safety')) * 100 AS composite_score,
           CASE WHEN composite_score >= 90 THEN 'A+' WHEN composite_score >= 80 THEN 'A'
                WHEN composite_score >= 70 THEN 'B+' WHEN composite_score >= 60 THEN 'B' ELSE 'C' END AS grade
    FROM ranked GROUP BY month_date, amfi_code
), chosen AS (
    SELECT month_date, amfi_code, grade AS portfolio FROM graded
    UNION ALL
    SELECT month_date, amfi_code, 'Top5' FROM graded WHERE composite_score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY month_date ORDER BY composite_score DESC, amfi_code) <= 5
), held AS (
    SELECT month_date, portfolio, count(*) AS fund_count, avg(p.nav / last_nav - 1) AS month_return
    FROM (FROM chosen JOIN ends USING (month_date, amfi_code)) c
    ASOF JOIN clean_nav_history p ON p.amfi_code = c.amfi_code AND last_day(month_date) >= p.date
    WHERE month_date < (SELECT max(month_date) FROM ends)
    GROUP BY ALL
)
SELECT *,
       (SELECT arg_max(filled_close, date) / nullif(arg_max(filled_close, date) FILTER (date < month_date), 0) - 1
        FROM benchmark_returns WHERE index_name = 'NIFTY100' AND date <= last_day(month_date)) AS index_return,
       100 * product(1 + month_return) OVER (PARTITION BY portfolio ORDER BY month_date) AS growth
FROM held
