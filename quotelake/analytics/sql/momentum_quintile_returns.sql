-- uses: daily_returns
with closes as (
    select symbol, date_trunc('month', price_date)::date as month, close_price::double as price
    from daily_returns
    where price_date in (select max(trade_date) from trading_days group by date_trunc('month', trade_date))
),
ranked as (
    select m.month, later.price / m.price - 1 as gain, count(*) over (partition by m.month) as total,
        row_number() over (partition by m.month order by round(m.price / earlier.price - 1, 9), m.symbol) as place
    from closes m
    join closes earlier on earlier.symbol = m.symbol and earlier.month = m.month - interval 3 month
    left join closes later on later.symbol = m.symbol and later.month = m.month + interval 1 month
)
select month, (5 * (place - 1) // total + 1)::int as quintile, count(*) as symbols, count(gain) as held,
    avg(gain) as forward_return
from ranked
group by all
