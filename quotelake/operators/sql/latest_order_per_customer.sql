select distinct on (o_custkey) o_custkey, o_orderkey, o_orderdate, o_orderstatus, o_orderpriority
from orders
order by o_orderdate desc, o_orderkey desc
