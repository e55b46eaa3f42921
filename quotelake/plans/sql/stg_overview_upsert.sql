-- uses: stg_overview, rebuilt_profiles
select n.*,
    case when o.ticker is null then 'inserted' when o is distinct from n then 'updated' else 'unchanged' end as action
from rebuilt_profiles n left join stg_overview o on o.ticker = n.ticker
