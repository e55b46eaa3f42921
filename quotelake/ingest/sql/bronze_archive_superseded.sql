-- uses: bronze_pulls, stg_daily_prices
select symbol, count(*) filter (not moves) as rows_kept, count(*) filter (moves) as rows_archived,
    sum(if(moves, strlen(raw_json), 0))::bigint as archived_bytes
from (
    select *, coalesce(pulled_at < timestamp '2024-10-01', false) and not exists (
        from stg_daily_prices s where s.symbol is not distinct from b.symbol and s.ingested_at_ts = b.pulled_at
    ) as moves
    from bronze_pulls b
    where table_name = 'time_series_daily'
)
group by symbol
