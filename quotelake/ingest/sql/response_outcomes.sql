-- uses: classified_responses
select request_id, function, symbol, outcome, message from classified_responses
