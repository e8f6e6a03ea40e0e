-- uses: investor_positions, latest_holdings
SELECT *, exposure_inr / sum(exposure_inr) OVER (PARTITION BY investor_id) AS share
FROM (
    SELECT investor_id, sector, sum(market_value_inr * weight_pct / 100) AS exposure_inr,
           count(DISTINCT amfi_code) AS fund_count
    FROM investor_positions JOIN latest_holdings USING (amfi_code)
    WHERE market_value_inr > 0 AND weight_pct > 0
    GROUP BY investor_id, sector
)
