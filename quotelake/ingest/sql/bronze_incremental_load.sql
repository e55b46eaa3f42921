-- uses: bronze_rows, opened_files
select distinct on (table_name, symbol, ingested_at)
    table_name, symbol, ingested_at, path, if(modified_at < timestamp '2024-12-24', 1, 2) as run
from opened_files f
where status = 'ok' and not exists (
    from bronze_rows b
    where b.table_name = f.table_name and b.symbol is not distinct from f.symbol
        and b.ingested_at is not distinct from f.ingested_at
)
order by run, path
