-- uses: deciding_pulls
select * exclude (pulled_at, state), pulled_at as dbt_valid_from,
    lead(pulled_at) over (partition by ticker order by pulled_at) as dbt_valid_to, dbt_valid_to is null as is_current
from (
    from deciding_pulls
    qualify state is distinct from lag(state) over (partition by ticker order by pulled_at)
)
