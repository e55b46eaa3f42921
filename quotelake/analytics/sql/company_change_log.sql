-- uses: dim_company_overview_scd2
from (
    select n.ticker, n.dbt_valid_from as changed_at,
        unnest(['company_name', 'sector', 'industry', 'exchange', 'country', 'currency', 'market_cap']) as attribute,
        unnest([o.company_name, o.sector, o.industry, o.exchange, o.country, o.currency, o.market_cap::varchar])
            as old_value,
        unnest([n.company_name, n.sector, n.industry, n.exchange, n.country, n.currency, n.market_cap::varchar])
            as new_value
    from dim_company_overview_scd2 n
    join dim_company_overview_scd2 o on o.ticker = n.ticker and o.dbt_valid_to = n.dbt_valid_from
)
where old_value is distinct from new_value
