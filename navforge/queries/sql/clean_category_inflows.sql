SELECT period AS month, name AS category, NUMBER(net_inflow_crore) AS net_inflow_crore
FROM (SELECT *, VALID_MONTH(month) AS period, TRIMMED(category) AS name FROM category_inflows)
WHERE period IS NOT NULL AND name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY period, name ORDER BY arrival_no) = 1
