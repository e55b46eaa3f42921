-- uses: bronze_pulls
with pulls as (
    select *, lead(pulled_at) over (partition by table_name, symbol order by pulled_at) as next_pull,
        max(pulled_at) over (partition by table_name) as horizon
    from (select distinct table_name, symbol, pulled_at from bronze_pulls)
    where symbol is not null and pulled_at is not null
)
select table_name, symbol, pulled_at as silent_from, coalesce(next_pull, horizon) as silent_until,
    next_pull is null as is_open, if(silent_until > silent_from + interval 7 day, 'error', 'warn') as severity
from pulls
where silent_until > silent_from + interval 2 day
