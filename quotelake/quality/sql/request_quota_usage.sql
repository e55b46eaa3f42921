-- uses: classified_responses
select account_id, requested_at::date as request_date, count(*) as requests, max(recent) as peak_load,
    count(*) filter (recent > 5) as over_minute_limit, greatest(count(*) - 25, 0) as over_day_limit,
    count(*) filter (outcome = 'rate_limit') as rate_limited
from (
    select *, count(*) over (
        partition by account_id order by epoch_us(requested_at) range between 59999999 preceding and current row
    ) as recent
    from classified_responses
)
group by account_id, request_date
