-- uses: fct_daily_prices
select
    case grouping(exchange, sector, month)
        when 0 then 'month' when 1 then 'sector' when 3 then 'exchange' else 'total'
    end as level,
    exchange, sector, month, count(*) as bars, count(distinct symbol) as symbols, sum(volume)::decimal(38, 0) as volume,
    sum(close_price::double * volume) as traded_value
from (select *, date_trunc('month', price_date)::date as month from fct_daily_prices)
where close_price > 0 and volume >= 0
group by rollup (exchange, sector, month)
having bars > 0
