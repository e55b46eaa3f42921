-- uses: daily_returns
select symbol, year(price_date)::int as year, count(*) as days,
    if(var_pop(market) > 0, regr_slope(log_return, market), null) as beta,
    if(var_pop(market) > 0 and var_pop(log_return) > 0, corr(log_return, market) ^ 2, null) as r_squared
from (
    select *, avg(log_return) over (partition by price_date) as market from daily_returns where log_return is not null
)
group by all
having days >= 60
