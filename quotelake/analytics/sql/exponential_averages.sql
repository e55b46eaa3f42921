-- uses: daily_returns
select symbol, price_date,
    list_reduce(closes, lambda average, x: 2 / 13 * x + 11 / 13 * average) as ema_12,
    list_reduce(closes, lambda average, x: 2 / 27 * x + 25 / 27 * average) as ema_26,
    sqrt(252 * list_reduce(squares, lambda variance, x: 0.94::double * variance + 0.06::double * x)) as ewma_volatility
from (
    select symbol, price_date, list(close_price::double) over so_far as closes,
        list(log_return * log_return) filter (log_return is not null) over so_far as squares
    from daily_returns
    window so_far as (partition by symbol order by price_date)
)
