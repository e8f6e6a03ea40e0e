-- uses: cleaned_row_counts, date_dimension
SELECT table_name, row_count AS source_rows,
       CASE WHEN complete_rows = row_count THEN row_count ELSE 0 END AS loaded_rows,
       CASE WHEN complete_rows = row_count THEN 'PASS' ELSE 'FAIL' END AS status,
       CASE WHEN of_funds AND (SELECT complete_rows < row_count FROM cleaned_row_counts WHERE table_name = 'dim_fund')
            THEN loaded_rows ELSE 0 END AS broken_references
FROM cleaned_row_counts
UNION ALL
SELECT 'dim_date', count(*), count(*), 'PASS', 0 FROM date_dimension
