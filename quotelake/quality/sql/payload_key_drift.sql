-- uses: bronze_pulls
select table_name, json_key,
    case
        when json_type(member) in ('BIGINT', 'UBIGINT', 'DOUBLE') then 'number'
        when json_type(member) = 'VARCHAR' then 'string'
        else coalesce(lower(json_type(member)), 'null')
    end as json_type,
    count(*) as payloads, count(distinct symbol) as symbols, min(pulled_at) as first_seen, max(pulled_at) as last_seen
from (
    select table_name, symbol, pulled_at, unnest(json_keys(payload)) as json_key, unnest(payload -> '$.*') as member
    from bronze_pulls
    where json_type(payload) = 'OBJECT'
)
group by all
