-- uses: fct_daily_prices
select * from fct_daily_prices
