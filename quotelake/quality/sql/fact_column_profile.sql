-- uses: fct_daily_prices
with cells as (
    -- The extra row of nulls lists the columns of an empty fact too.
    from (select 1 as weight, columns(*)::varchar from fct_daily_prices union all by name select 0 as weight)
    unpivot include nulls (cell for column_name in (columns(* exclude weight)))
)
select column_name, sum(weight)::bigint as row_count, row_count - count(cell) as null_count,
    count(distinct cell) as distinct_count, min(amount) as min_number, max(amount) as max_number
from (
    select *,
        if(regexp_matches(column_name, '_price$|volume|market_cap'), try_cast(cell as decimal(38, 9)), null) as amount
    from cells
)
group by column_name
