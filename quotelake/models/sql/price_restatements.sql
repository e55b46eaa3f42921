-- uses: price_bar_history
with pulls as (
    select distinct on (symbol, price_date, ingested_at_ts) *
    from price_bar_history
    where ingested_at_ts is not null
    order by recency_rank
)
select symbol, price_date, ingested_at_ts as restated_at, earlier.ingested_at_ts as previous_pulled_at,
    concat_ws(',',
        if(open_price is distinct from earlier.open_price, 'open_price', null),
        if(high_price is distinct from earlier.high_price, 'high_price', null),
        if(low_price is distinct from earlier.low_price, 'low_price', null),
        if(close_price is distinct from earlier.close_price, 'close_price', null),
        if(volume is distinct from earlier.volume, 'volume', null)
    ) as changed_fields,
    earlier.close_price as old_close, close_price as new_close, earlier.volume as old_volume, volume as new_volume
from (select *, lag(pulls) over (partition by symbol, price_date order by ingested_at_ts) as earlier from pulls)
where previous_pulled_at is not null and changed_fields != ''
