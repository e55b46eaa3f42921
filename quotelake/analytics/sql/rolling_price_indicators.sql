-- uses: daily_returns
select symbol, price_date,
    if(count(*) over last_20 = 20, avg(close_price) over last_20, null) as sma_20,
    if(count(*) over last_50 = 50, avg(close_price) over last_50, null) as sma_50,
    max(close_price) over last_252 as high_252,
    if(count(log_return) over last_20 >= 15, stddev_samp(log_return) over last_20 * sqrt(252), null) as volatility_20
from daily_returns
window last_20 as (partition by symbol order by price_date rows 19 preceding),
    last_50 as (partition by symbol order by price_date rows 49 preceding),
    last_252 as (partition by symbol order by price_date rows 251 preceding)
