-- uses: alpha_beta
SELECT amfi_code, count(*) AS pair_count, alpha, beta, CASE WHEN min(y) < max(y) THEN corr(y, x) ** 2 END AS r_squared,
       sqrt(sum((y - alpha / 252 - beta * x) ** 2) / (count(*) - 2) / (var_pop(x) * count(*))) AS beta_std_error,
       CASE WHEN beta > 1 THEN 'Aggressive' WHEN abs(beta) <= 0.1 AND alpha > 0 THEN 'Market-Neutral'
            WHEN beta < 0.8 THEN 'Defensive' ELSE 'Market-Like' END AS risk_profile
FROM alpha_beta JOIN market_pairs USING (amfi_code)
WHERE beta IS NOT NULL
GROUP BY amfi_code, alpha, beta
