-- uses: dim_company_overview_scd2
select month, ticker, company_name, sector, exchange, currency, market_cap,
    if(market_cap is null, null, rank() over (partition by month, sector order by market_cap desc)) as cap_rank
from (select make_date(2024, range, 1) as month, make_date(2024, range, 1) + interval 1 month as cut from range(1, 13))
join dim_company_overview_scd2 on dbt_valid_from < cut and coalesce(dbt_valid_to, timestamp 'infinity') >= cut
