-- uses: profile_pulls
with recursive pulls as (select * from profile_pulls where not is_refused),
links (a, b) as (
    select symbol, ticker from pulls where symbol is not null
    union select ticker, symbol from pulls where symbol is not null
    union select ticker, ticker from pulls
),
reach (name, other) as (select a, a from links union select name, b from reach join links on a = other),
members as (select name, min(other) as group_id, count(*) as group_size from reach group by name),
latest as (
    select distinct on (group_id) group_id, ticker as current_ticker
    from pulls join members on name = ticker
    order by ingested_at_ts desc, ticker desc
)
select name, group_id, group_size, current_ticker from members join latest using (group_id)
