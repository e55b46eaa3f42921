-- uses: fct_daily_prices
select symbol, date_trunc('month', price_date)::date as month, count(*) as bars,
    first(open_price order by price_date) filter (open_price is not null) as open_price,
    max(high_price) as high_price, min(low_price) as low_price, last(close_price order by price_date) as close_price,
    sum(volume)::decimal(38, 0) as volume, max(price_date) as last_date,
    last(sector order by price_date) as sector, last(market_cap order by price_date) as market_cap
from fct_daily_prices
where symbol is not null and close_price > 0
group by symbol, month
