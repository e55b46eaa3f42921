-- uses: dim_company_overview_scd2, rebuilt_dimension
select n.*,
    case when o.ticker is null then 'inserted' when o is distinct from n then 'updated' else 'unchanged' end as action
from rebuilt_dimension n
left join dim_company_overview_scd2 o on o.ticker = n.ticker and o.dbt_valid_from = n.dbt_valid_from
union all
select *, 'deleted' from dim_company_overview_scd2 anti join rebuilt_dimension using (ticker, dbt_valid_from)
