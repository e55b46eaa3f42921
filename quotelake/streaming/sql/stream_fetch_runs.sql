-- uses: classified_responses
with pauses as (
    select *, requested_at - lag(requested_at) over (partition by account_id order by requested_at) as pause
    from classified_responses
),
numbered as (
    select *, count(*) filter (pause > interval 5 minute) over (partition by account_id order by requested_at) as run
    from pauses
)
select account_id, min(requested_at) as started_at, max(requested_at) as ended_at, count(*) as requests,
    count(distinct symbol) as symbols, count(*) filter (outcome != 'ok') as failed
from numbered
group by account_id, run
