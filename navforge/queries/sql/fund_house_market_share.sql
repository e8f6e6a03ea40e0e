-- uses: clean_aum
WITH latest AS (
    SELECT d.date, fund_house, arg_max(aum_crore, a.date) AS assets
    FROM (SELECT DISTINCT date FROM clean_aum) d JOIN clean_aum a ON a.date <= d.date AND aum_crore IS NOT NULL
    GROUP BY ALL
)
SELECT date, fund_house, aum_crore, aum_crore / nullif(total, 0) AS market_share,
       aum_crore / lag(aum_crore) OVER (PARTITION BY fund_house ORDER BY date) - 1 AS growth
FROM clean_aum JOIN (SELECT date, sum(assets) AS total FROM latest GROUP BY date) USING (date)
WHERE aum_crore > 0
