-- uses: clean_transactions
SELECT row_number() OVER (ORDER BY arrival_no) AS transaction_id, * FROM clean_transactions
