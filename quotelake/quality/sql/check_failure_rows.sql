-- uses: stg_overview, stg_daily_prices, dim_company_overview_scd2, fct_daily_prices
with bars as (
    select 'stg_daily_prices' as model, symbol, price_date, close_price from stg_daily_prices
    union all
    select 'fct_daily_prices', symbol, price_date, close_price from fct_daily_prices
),
findings (model, check_name, column_name, symbol, price_date, valid_from, bad_text, bad_number, fails) as (
    select 'stg_overview', 'not_null', unnest(['ticker', 'company_name', 'sector', 'exchange', 'market_cap']),
        ticker, null::date, null::timestamp, null::varchar, null::decimal(38, 9),
        unnest([ticker is null, company_name is null, sector is null, exchange is null, market_cap is null])
    from stg_overview
    union all
    select 'stg_overview', 'accepted_values', 'exchange', ticker, null, null, exchange, null,
        exchange not in ('NYSE', 'NASDAQ', 'BATS', 'AMEX')
    from stg_overview
    union all
    select model, 'not_null', unnest(['symbol', 'price_date', 'close_price']), symbol, price_date, null, null, null,
        unnest([symbol is null, price_date is null, close_price is null])
    from bars
    union all
    select 'fct_daily_prices', 'between', unnest(['close_price', 'volume']), symbol, price_date, null, null,
        unnest([close_price, volume]),
        unnest([close_price not between 0 and 100000, volume not between 0 and 10000000000])
    from fct_daily_prices
    union all
    select 'dim_company_overview_scd2', unnest(['not_null', 'between']), unnest(['ticker', 'market_cap']), ticker, null,
        dbt_valid_from, null, unnest([null, market_cap]),
        unnest([ticker is null, market_cap not between 0 and 10000000000000])
    from dim_company_overview_scd2
)
select model, check_name, column_name, if(check_name = 'not_null', 'error', 'warn') as severity,
    symbol, price_date, valid_from, bad_text, bad_number
from findings
where fails
