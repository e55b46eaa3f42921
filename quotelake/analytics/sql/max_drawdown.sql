-- uses: daily_returns
with troughs as (
    select distinct on (symbol) symbol, price_date as trough_date, peak,
        1 - close_price::double / peak::double as drawdown
    from (select *, max(close_price) over (partition by symbol order by price_date) as peak from daily_returns)
    qualify bool_or(close_price < peak) over (partition by symbol)
    order by round(drawdown, 9) desc, price_date
)
select symbol, coalesce(drawdown, 0) as max_drawdown,
    min(price_date) filter (close_price = peak) as peak_date, trough_date,
    min(price_date) filter (price_date > trough_date and close_price >= peak) as recovery_date
from daily_returns left join troughs using (symbol)
group by all
