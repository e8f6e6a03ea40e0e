-- uses: clean_benchmarks
SELECT *, filled_close / nullif(lag(filled_close) OVER (PARTITION BY index_name ORDER BY date), 0) - 1 AS index_return
FROM (
    SELECT index_name, date, close_value,
           last_value(close_value IGNORE NULLS) OVER (PARTITION BY index_name ORDER BY date) AS filled_close
    FROM clean_benchmarks
)
