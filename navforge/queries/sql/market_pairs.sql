-- uses: daily_returns, benchmark_returns
SELECT amfi_code, date, daily_return AS y, index_return AS x
FROM daily_returns JOIN benchmark_returns USING (date)
WHERE index_name = 'NIFTY100' AND daily_return IS NOT NULL AND index_return IS NOT NULL
