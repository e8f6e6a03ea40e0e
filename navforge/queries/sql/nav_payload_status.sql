-- uses: checked_responses
SELECT response_id, amfi_code, status, len(elements)::INTEGER AS record_count FROM checked_responses
