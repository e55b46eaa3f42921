-- uses: daily_returns, fct_daily_prices
with days as (
    select f.sector, r.price_date, count(*) as members, sum(f.market_cap)::decimal(38, 0) as total_market_cap,
        sum(f.market_cap * r.daily_return) / sum(f.market_cap) as sector_return
    from daily_returns r
    join (select trade_date, lag(trade_date) over (order by trade_date) as previous_day from trading_days)
        on trade_date = r.price_date
    join fct_daily_prices f on f.symbol = r.symbol and f.price_date = previous_day
    where r.daily_return is not null and f.sector is not null and f.market_cap > 0
    group by all
)
select *, 100 * product(1 + sector_return) over (partition by sector order by price_date) as index_level from days
