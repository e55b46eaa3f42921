-- uses: rated_pulls
with watched as (
    select symbol, unnest(['overview', 'time_series_daily']) as table_name, count(distinct account_id) as accounts
    from watchlist
    where (added_on is null or added_on <= date '2024-12-22') and (removed_on is null or removed_on > date '2024-12-22')
    group by symbol
),
last_pulls as (
    select symbol, table_name, max(pulled_at) as last_pull
    from rated_pulls
    where is_usable and pulled_at <= timestamp '2024-12-22'
    group by all
)
select *,
    case
        when last_pull is null then 'never'
        when last_pull < timestamp '2024-12-15' then 'error'
        when last_pull < timestamp '2024-12-20' then 'warn'
        else 'pass'
    end as status
from watched left join last_pulls using (symbol, table_name)
