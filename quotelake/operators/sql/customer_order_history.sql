with snapshots as (
    select distinct on (o_custkey, o_orderdate) *, [o_orderstatus, o_orderpriority] as state
    from orders
    where o_custkey is not null and o_orderdate is not null
    order by o_orderkey desc
)
select o_custkey, o_orderstatus, o_orderpriority, o_orderdate as valid_from,
    lead(o_orderdate) over (partition by o_custkey order by o_orderdate) as valid_to, valid_to is null as is_current
from (from snapshots qualify state is distinct from lag(state) over (partition by o_custkey order by o_orderdate))
