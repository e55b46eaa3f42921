-- uses: dim_company_overview_scd2
select ticker, sector, industry, exchange, min(dbt_valid_from) as valid_from,
    last(dbt_valid_to order by dbt_valid_from) as valid_to, bool_or(is_current) as is_current, count(*) as versions,
    min(market_cap) as min_market_cap, max(market_cap) as max_market_cap
from (
    select *, row_number() over (partition by ticker order by dbt_valid_from)
        - row_number() over (partition by ticker, sector, industry, exchange order by dbt_valid_from) as run
    from dim_company_overview_scd2
)
group by ticker, sector, industry, exchange, run
