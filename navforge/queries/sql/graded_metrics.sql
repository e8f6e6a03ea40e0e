-- uses: fund_scorecard, sortino_ratios
SELECT amfi_code, f.scheme_name, f.fund_house, cagr_1y, c.cagr_3y, cagr_5y, annualized_return, annualized_volatility,
       s.sharpe_ratio, downside_deviation, sortino_ratio, a.alpha, beta, d.max_drawdown, peak_date, trough_date,
       composite_score, grade
FROM fund_scorecard f
LEFT JOIN fund_cagr c USING (amfi_code) LEFT JOIN sharpe_ratios s USING (amfi_code)
LEFT JOIN sortino_ratios USING (amfi_code) LEFT JOIN alpha_beta a USING (amfi_code)
LEFT JOIN max_drawdown d USING (amfi_code)
