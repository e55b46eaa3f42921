-- uses: bronze_rows, bronze_reload
select table_name, symbol, ingested_at, count(*) filter (not is_new) as rows_before,
    count(*) filter (is_new) as rows_appended, count(*) as rows_after
from (select *, false as is_new from bronze_rows union all select *, true from bronze_reload)
group by all
