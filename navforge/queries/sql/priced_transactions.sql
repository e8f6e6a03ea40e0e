-- uses: clean_transactions, clean_nav_history
SELECT arrival_no, investor_id, amfi_code, transaction_date, transaction_type, amount_inr, nav_date, nav,
       CASE WHEN transaction_type = 'REDEMPTION' THEN -amount_inr ELSE amount_inr END / nav AS units
FROM (
    SELECT t.*, CASE WHEN b.date IS NULL OR a.date - transaction_date < transaction_date - b.date
                     THEN a.date ELSE b.date END AS nav_date
    FROM clean_transactions t
    ASOF LEFT JOIN clean_nav_history b ON t.amfi_code = b.amfi_code AND t.transaction_date >= b.date
    ASOF LEFT JOIN clean_nav_history a ON t.amfi_code = a.amfi_code AND t.transaction_date <= a.date
) LEFT JOIN (SELECT amfi_code, date AS nav_date, nav FROM clean_nav_history) USING (amfi_code, nav_date)
