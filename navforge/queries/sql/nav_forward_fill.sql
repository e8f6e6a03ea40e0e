-- uses: first_prices, clean_nav_history
SELECT f.amfi_code, f.date, p.nav, p.date AS source_date, coalesce(p.date < f.date, false) AS filled
FROM first_prices f ASOF LEFT JOIN clean_nav_history p ON f.amfi_code = p.amfi_code AND f.date >= p.date
