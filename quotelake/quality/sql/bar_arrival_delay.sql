-- uses: accepted_bars
with delays as (
    select price_date, floor(date_diff('microsecond', closes_at, min(ingested_at_ts)) / 1e6)::bigint as delay
    from accepted_bars join trading_days on trade_date = price_date
    where symbol is not null and ingested_at_ts is not null and close_price is not null
    group by symbol, price_date, closes_at
)
select price_date, len(sorted) as symbols, sorted[1] as min_delay, sorted[(symbols + 1) // 2] as median_delay,
    sorted[(95 * symbols + 99) // 100] as p95_delay, sorted[-1] as max_delay
from (select price_date, list(delay order by delay) as sorted from delays group by price_date)
