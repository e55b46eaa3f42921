-- uses: stg_daily_prices
with days as (select trade_date, row_number() over (order by trade_date) as day_number from trading_days),
spans as (
    select symbol, min(price_date) as first_day, max(price_date) as last_day
    from stg_daily_prices join days on trade_date = price_date
    where symbol is not null
    group by symbol
),
absent as (
    select symbol, trade_date, day_number - row_number() over (partition by symbol order by trade_date) as gap
    from spans join days on trade_date between first_day and last_day
    where not exists (from stg_daily_prices p where p.symbol = spans.symbol and p.price_date = trade_date)
)
select symbol, min(trade_date) as gap_start, max(trade_date) as gap_end, count(*)::int as missing_days
from absent
group by symbol, gap
