WITH parsed AS (
    SELECT DISTINCT response_id, amfi_code, fetched_at, http_status,
           CASE WHEN json_valid(body) THEN body END AS document
    FROM nav_payloads
), listed AS (
    SELECT *, CASE WHEN http_status < 400 AND json_type(document, '$.data') = 'ARRAY'
                   THEN json_extract(document, '$.data[*]') END AS elements
    FROM parsed
)
SELECT response_id, amfi_code, fetched_at, elements,
       CASE WHEN http_status IS NULL THEN 'no_response' WHEN http_status >= 400 THEN 'http_error'
            WHEN document IS NULL THEN 'bad_json' WHEN elements IS NULL THEN 'no_data_list'
            WHEN len(elements) = 0 THEN 'empty_list'
            WHEN len(json_extract(document, '$.data[*].date')) = 0 OR len(json_extract(document, '$.data[*].nav')) = 0
                 THEN 'missing_field'
            ELSE 'ok' END AS status
FROM listed
