-- uses: fct_daily_prices, stg_overview
select date_trunc('month', price_date)::date as month, f.sector as sector_then, o.sector as sector_now,
    f.sector is distinct from o.sector as is_reclassified, count(*) as bars, count(distinct f.symbol) as symbols,
    coalesce(sum(close_price::double * volume) filter (close_price > 0 and volume > 0), 0) as traded_value
from fct_daily_prices f left join stg_overview o on o.ticker = f.symbol
where company_info_valid_from is not null
group by all
