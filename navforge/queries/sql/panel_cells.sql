-- uses: fund_scorecard, clean_benchmarks
WITH leaders AS (
    SELECT (row_number() OVER (ORDER BY composite_score DESC NULLS LAST, amfi_code))::INTEGER AS series_no,
           amfi_code, scheme_name
    FROM fund_scorecard QUALIFY series_no <= 5
), period AS (
    SELECT * FROM (
        SELECT series_no, amfi_code, scheme_name, scheme_name[:20] || '...' AS label, date, nav AS value
        FROM leaders JOIN clean_nav_history USING (amfi_code)
        UNION ALL SELECT 6, NULL, NULL, 'Nifty 50 Index', date, close_value FROM clean_benchmarks
                  WHERE index_name = 'NIFTY50'
        UNION ALL SELECT 7, NULL, NULL, 'Nifty 100 Index', date, close_value FROM clean_benchmarks
                  WHERE index_name = 'NIFTY100'
    ) WHERE date >= (SELECT max(date) - INTERVAL 3 YEAR FROM clean_nav_history)
), days AS (
    SELECT date FROM period WHERE series_no <= 5 INTERSECT SELECT date FROM period WHERE series_no > 5
)
SELECT s.*, days.date, value
FROM (SELECT DISTINCT series_no, amfi_code, scheme_name, label FROM period) s
LEFT JOIN days ON true
LEFT JOIN period USING (series_no, date)
