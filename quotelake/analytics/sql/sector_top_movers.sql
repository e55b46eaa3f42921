-- uses: daily_returns, fct_daily_prices
select sector, price_date, if(daily_return > 0, 'gainer', 'loser') as side,
    (row_number() over (
        partition by sector, price_date, daily_return > 0 order by abs(round(daily_return, 9)) desc, symbol
    ))::int as "position",
    symbol, company_name, daily_return
from daily_returns join fct_daily_prices using (symbol, price_date)
where daily_return != 0 and sector is not null
qualify "position" <= 3
