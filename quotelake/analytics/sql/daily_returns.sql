-- uses: stg_daily_prices
with usable as (
    from stg_daily_prices
    join (select trade_date, lag(trade_date) over (order by trade_date) as previous_day from trading_days)
        on trade_date = price_date
    where symbol is not null and close_price > 0
)
select t.symbol, t.price_date, t.close_price, t.volume, y.close_price as prev_close,
    t.close_price::double / y.close_price::double - 1 as daily_return,
    ln(t.close_price::double / y.close_price::double) as log_return
from usable t left join usable y on y.symbol = t.symbol and y.price_date = t.previous_day
