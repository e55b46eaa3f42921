-- uses: classified_responses
select distinct on (p.request_id) p.request_id as price_request_id, p.account_id, p.symbol, p.requested_at,
    o.request_id as overview_request_id, o.requested_at as overview_requested_at
from classified_responses p
left join classified_responses o on o.function = 'OVERVIEW' and o.outcome = 'ok'
    and o.account_id = p.account_id and o.symbol = p.symbol
    and o.requested_at between p.requested_at and p.requested_at + interval 60 second
where p.function = 'TIME_SERIES_DAILY' and p.outcome = 'ok'
order by o.requested_at, o.request_id
