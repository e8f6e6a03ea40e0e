SELECT period AS month, NUMBER(total_folios_crore) AS total_folios_crore,
       NUMBER(equity_folios_crore) AS equity_folios_crore, NUMBER(debt_folios_crore) AS debt_folios_crore,
       NUMBER(hybrid_folios_crore) AS hybrid_folios_crore, NUMBER(others_folios_crore) AS others_folios_crore
FROM (SELECT *, VALID_MONTH(month) AS period FROM industry_folio_count)
WHERE period IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY period ORDER BY arrival_no) = 1
