-- uses: checked_responses
SELECT amfi_code, response_id, fetched_at, record_no::INTEGER AS record_no,
       json_extract_string(element, '$.date') AS date, json_extract_string(element, '$.nav') AS nav
FROM (SELECT *, unnest(elements) AS element, generate_subscripts(elements, 1) AS record_no
      FROM checked_responses WHERE status = 'ok')
