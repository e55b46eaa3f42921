-- uses: fct_daily_prices, rebuilt_fact
select * from fct_daily_prices where price_date not between date '2024-06-01' and date '2024-09-30'
union all
select * from rebuilt_fact where price_date between date '2024-06-01' and date '2024-09-30'
