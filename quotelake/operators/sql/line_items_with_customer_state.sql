-- uses: customer_order_history
select l_orderkey, l_linenumber, l_shipdate::date as ship_date, o.o_custkey,
    v.o_orderstatus, v.o_orderpriority, v.valid_from, v.valid_to
from lineitem
left join orders o on o.o_orderkey = l_orderkey
left join (
    select *, valid_from = min(valid_from) over (partition by o_custkey) as is_first from customer_order_history
) v on v.o_custkey = o.o_custkey
    and l_shipdate::date >= if(v.is_first, date '1970-01-01', v.valid_from::date)
    and l_shipdate::date < coalesce(v.valid_to::date, date 'infinity')
