SELECT day AS date, house AS fund_house, NUMBER(aum_lakh_crore) AS aum_lakh_crore,
       NUMBER(aum_crore) AS aum_crore, try_cast(WHOLE(num_schemes) AS INTEGER) AS num_schemes
FROM (SELECT *, VALID_DATE(date) AS day, TRIMMED(fund_house) AS house FROM aum_by_fund_house)
WHERE day IS NOT NULL AND house IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY day, house ORDER BY arrival_no) = 1
