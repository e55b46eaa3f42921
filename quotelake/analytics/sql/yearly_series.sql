-- One return per trading day of 2024, 0 if unknown, for each symbol that has enough of them and is not constant.
-- uses: daily_returns
with symbols as (
    select symbol, count(log_return) as days
    from daily_returns where year(price_date) = 2024 group by symbol having days >= 120
)
select s.symbol, s.days, trade_date, coalesce(log_return, 0) as move
from symbols s
join trading_days on year(trade_date) = 2024
left join daily_returns r on r.symbol = s.symbol and r.price_date = trade_date
qualify min(move) over (partition by s.symbol) < max(move) over (partition by s.symbol)
