-- uses: fct_daily_prices, profile_pulls
with counts as (
    select symbol, count(*) as price_rows,
        count(*) filter (company_info_valid_from::date <= price_date) as "matched",
        count(*) filter (company_info_valid_from::date > price_date) as back_extended,
        count(*) filter (company_info_valid_from is null and ticker is not null) as before_epoch,
        count(*) filter (ticker is null) as unknown_company
    from fct_daily_prices left join (select distinct ticker from dim_company_overview_scd2) on ticker = symbol
    group by symbol
),
answers as (
    select distinct on (symbol) symbol, ticker
    from profile_pulls where not is_refused order by ingested_at_ts desc, ticker desc
)
select counts.*, if(unknown_company > 0, ticker, null) as suggested_ticker
from counts left join answers using (symbol)
