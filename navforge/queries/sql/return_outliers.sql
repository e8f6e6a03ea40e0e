-- uses: return_box_stats
SELECT amfi_code, date, daily_return,
       CASE WHEN daily_return < (SELECT q1 - 1.5 * (q3 - q1) FROM return_box_stats) THEN 'low'
            WHEN daily_return > (SELECT q3 + 1.5 * (q3 - q1) FROM return_box_stats) THEN 'high' END AS side
FROM daily_returns
WHERE side IS NOT NULL
