-- uses: bar_fields, accepted_bars, stg_daily_prices
select symbol, count(*) filter (stage = 'delivered') as delivered, count(*) filter (stage = 'staged') as staged,
    count(*) filter (stage = 'accepted') - staged as superseded, delivered - staged - superseded as quarantined,
    count(*) filter (stage = 'broken') as broken_payloads
from (
    select symbol, 'delivered' as stage from bar_fields where field = '1. open'
    union all select symbol, 'accepted' from accepted_bars
    union all select symbol, 'staged' from stg_daily_prices
    union all select symbol, 'broken' from bronze_pulls where table_name = 'time_series_daily' and payload is null
)
group by symbol
