-- uses: clean_fund_master, clean_nav_history, clean_scheme_performance, clean_benchmarks
WITH nulls AS (
    SELECT 'fund_master' AS dataset, *, (SELECT count(*) FROM clean_fund_master) AS row_count,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM clean_fund_master)) AS distinct_rows
    FROM (SELECT count(COLUMNS(*)) FROM clean_fund_master) UNPIVOT (filled FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'nav_history', *, (SELECT count(*) FROM clean_nav_history),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM clean_nav_history))
    FROM (SELECT count(COLUMNS(*)) FROM clean_nav_history) UNPIVOT (filled FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'scheme_performance', *, (SELECT count(*) FROM clean_scheme_performance),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM clean_scheme_performance))
    FROM (SELECT count(COLUMNS(*)) FROM clean_scheme_performance) UNPIVOT (filled FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'benchmark_indices', *, (SELECT count(*) FROM clean_benchmarks),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM clean_benchmarks))
    FROM (SELECT count(COLUMNS(*)) FROM clean_benchmarks) UNPIVOT (filled FOR column_name IN (COLUMNS(*)))
)
SELECT dataset, column_name, row_count - filled AS null_count, row_count,
       (count(*) OVER (PARTITION BY dataset))::INTEGER AS column_count,
       (sum(row_count - filled) OVER (PARTITION BY dataset))::BIGINT AS total_nulls,
       row_count - distinct_rows AS duplicate_rows, row_count = distinct_rows AS passed
FROM nulls
