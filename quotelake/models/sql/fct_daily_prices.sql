-- uses: stg_daily_prices, dim_company_overview_scd2
select p.* exclude (ingested_at_ts), v.company_name, v.sector, v.industry, v.exchange, v.country, v.market_cap,
    v.dbt_valid_from as company_info_valid_from, v.dbt_valid_to as company_info_valid_to
from stg_daily_prices p
left join (
    select *, dbt_valid_from = min(dbt_valid_from) over (partition by ticker) as is_first from dim_company_overview_scd2
) v on v.ticker = p.symbol
    and p.price_date >= if(v.is_first, date '1970-01-01', v.dbt_valid_from::date)
    and p.price_date < coalesce(v.dbt_valid_to::date, date 'infinity')
