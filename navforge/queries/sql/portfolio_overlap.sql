-- uses: clean_fund_master, stock_weights
WITH held AS (SELECT w.*, fund_house FROM stock_weights w JOIN clean_fund_master USING (amfi_code))
SELECT fund_house, a.amfi_code AS code_a, b.amfi_code AS code_b, count(*) AS common_stocks,
       sum(least(a.weight, b.weight))::DOUBLE AS overlap_pct
FROM held a JOIN held b USING (fund_house, stock_symbol)
WHERE a.amfi_code < b.amfi_code
GROUP BY ALL
