-- uses: clean_fund_master, drawdown_series
SELECT amfi_code, scheme_name, fund_house, drawdown AS max_drawdown,
       (SELECT min(date) FROM clean_nav_history p WHERE p.amfi_code = t.amfi_code AND p.nav = t.running_peak)
           AS peak_date,
       date AS trough_date
FROM (
    SELECT * FROM drawdown_series
    QUALIFY row_number() OVER (PARTITION BY amfi_code ORDER BY drawdown, date) = 1
        AND count(*) OVER (PARTITION BY amfi_code) >= 2
) t JOIN clean_fund_master USING (amfi_code)
