-- uses: classified_responses
select distinct on (path) lower(function) || '/' || symbol || '_' || stamp || '.json' as path,
    stamp as ingested_at, 'quote_feed' as source, function, symbol, json(body)::varchar as data
from (select *, strftime(requested_at, '%Y%m%dT%H%M%SZ') as stamp from classified_responses where outcome = 'ok')
order by requested_at desc, request_id desc
