-- uses: daily_returns
with days as (
    select symbol, trade_date
    from (select symbol, min(price_date) as first_day, max(price_date) as last_day from daily_returns group by symbol)
    join trading_days on trade_date between first_day and last_day
)
select d.symbol, d.trade_date as price_date, r.close_price, r.price_date as observed_on,
    (row_number() over (partition by d.symbol, r.price_date order by d.trade_date) - 1)::int as days_stale
from days d asof join daily_returns r on r.symbol = d.symbol and r.price_date <= d.trade_date
