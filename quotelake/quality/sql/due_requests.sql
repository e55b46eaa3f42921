-- uses: watchlist_freshness
with lists as (
    select symbol, account_id, count(*) over (partition by account_id) as list_length
    from watchlist
    where coalesce(added_on <= date '2024-12-22', true) and coalesce(removed_on > date '2024-12-22', true)
    group by symbol, account_id
),
queued as (
    select *, row_number() over (partition by account_id order by last_pull nulls first, symbol, table_name) - 1 as turn
    from watchlist_freshness
    join (select distinct on (symbol) * from lists order by list_length, account_id) using (symbol)
    where status != 'pass'
)
select account_id, timestamp '2024-12-22' + to_seconds(turn // 25 * 86400 + turn % 25 * 13) as request_at,
    symbol, upper(table_name) as function, last_pull, status
from queued
