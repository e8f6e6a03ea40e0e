-- uses: clean_fund_master, clean_nav_history
WITH spans AS (
    SELECT amfi_code, horizon, (last_date - date) / 365.25e0 AS years, last_nav / nav AS multiple
    FROM (SELECT amfi_code, max(date) AS last_date, arg_max(nav, date) AS last_nav, unnest([1, 3, 5]) AS horizon
          FROM clean_nav_history GROUP BY amfi_code HAVING count(*) >= 2)
    JOIN clean_nav_history USING (amfi_code)
    QUALIFY row_number() OVER (PARTITION BY amfi_code, horizon
                               ORDER BY abs(date - (last_date - to_years(horizon))::DATE), date) = 1
)
SELECT amfi_code, scheme_name, fund_house, category, sub_category, max(rate) FILTER (horizon = 1) AS cagr_1y,
       max(rate) FILTER (horizon = 3) AS cagr_3y, max(rate) FILTER (horizon = 5) AS cagr_5y
FROM (SELECT *, CASE WHEN years > 0.1 THEN pow(multiple, 1 / years) - 1 END AS rate FROM spans)
JOIN clean_fund_master USING (amfi_code)
GROUP BY ALL
