-- uses: classified_responses
select date_trunc('hour', requested_at) as hour_start, function, outcome, count(*) as requests,
    sum(coalesce(strlen(body), 0))::bigint as body_bytes
from classified_responses
group by all
