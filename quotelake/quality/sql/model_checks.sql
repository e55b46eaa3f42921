-- uses: check_failure_rows
with row_checks (model, check_name, column_name) as (
    select 'stg_overview', 'not_null', unnest(['ticker', 'company_name', 'sector', 'exchange', 'market_cap'])
    union all select 'stg_overview', 'accepted_values', 'exchange'
    union all select 'stg_daily_prices', 'not_null', unnest(['symbol', 'price_date', 'close_price'])
    union all select 'fct_daily_prices', 'not_null', unnest(['symbol', 'price_date', 'close_price'])
    union all select 'fct_daily_prices', 'between', unnest(['close_price', 'volume'])
    union all select 'dim_company_overview_scd2', unnest(['not_null', 'between']), unnest(['ticker', 'market_cap'])
),
counted as (
    select model, check_name, column_name, count(severity) as failures
    from row_checks left join check_failure_rows using (model, check_name, column_name)
    group by all
    union all
    select 'stg_overview', 'unique', 'ticker', count(ticker)
    from (select ticker from stg_overview group by ticker having count(*) > 1)
    union all
    select 'stg_daily_prices', 'unique_combination', 'symbol,price_date', count(*)
    from (select 1 from stg_daily_prices group by symbol, price_date having count(*) > 1)
    union all
    select 'fct_daily_prices', 'unique_combination', 'symbol,price_date', count(*)
    from (select 1 from fct_daily_prices group by symbol, price_date having count(*) > 1)
    union all
    select 'fct_daily_prices', 'row_count', '*', (count(*) = 0)::bigint from fct_daily_prices
)
select model, check_name, column_name, if(check_name in ('accepted_values', 'between'), 'warn', 'error') as severity,
    failures, if(failures = 0, 'pass', severity) as status
from counted
