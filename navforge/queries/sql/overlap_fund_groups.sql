-- uses: portfolio_overlap
WITH RECURSIVE links AS (
    SELECT unnest([code_a, code_b]) AS here, unnest([code_b, code_a]) AS there
    FROM portfolio_overlap WHERE overlap_pct >= 50
), reached AS (
    SELECT amfi_code, amfi_code AS here FROM clean_holdings
    UNION
    SELECT amfi_code, there FROM reached JOIN links USING (here)
)
SELECT amfi_code, min(here) AS group_code, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.here = amfi_code) AS link_count
FROM reached
GROUP BY amfi_code
