-- uses: deciding_pulls
select * exclude (state), (sum(is_new_version) over (partition by ticker order by pulled_at))::bigint as version_id
from (
    select *, (state is distinct from lag(state, 1, list_resize([]::varchar[], 7)) over in_time)::int as is_new_version
    from deciding_pulls
    window in_time as (partition by ticker order by pulled_at)
)
