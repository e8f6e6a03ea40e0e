-- uses: portfolio_overlap
SELECT amfi_code, row_number() OVER (PARTITION BY amfi_code ORDER BY overlap_pct DESC, other_code)::INTEGER AS place,
       other_code, common_stocks, overlap_pct
FROM (SELECT *, unnest([code_a, code_b]) AS amfi_code, unnest([code_b, code_a]) AS other_code FROM portfolio_overlap)
QUALIFY place <= 3
