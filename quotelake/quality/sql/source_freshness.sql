-- uses: bronze_pulls
select table_name, as_of, max_loaded_at, date_diff('second', max_loaded_at, as_of) as age_seconds,
    case when age_seconds <= 2 * 86400 then 'pass' when age_seconds <= 7 * 86400 then 'warn' else 'error' end as status
from (
    select table_name, max(compact_time) as max_loaded_at
    from unnest(['overview', 'time_series_daily']) sources(table_name) left join bronze_pulls using (table_name)
    group by table_name
), unnest([timestamp '2024-12-22', timestamp '2024-12-25', timestamp '2025-01-01']) moments(as_of)
