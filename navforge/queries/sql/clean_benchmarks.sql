SELECT day AS date, name AS index_name, NUMBER(close_value) AS close_value
FROM (SELECT *, VALID_DATE(date) AS day, TRIMMED(index_name) AS name FROM benchmark_indices)
WHERE day IS NOT NULL AND name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY day, name ORDER BY arrival_no) = 1
