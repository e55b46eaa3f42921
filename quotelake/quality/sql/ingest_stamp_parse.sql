-- uses: bronze_pulls
select table_name, ingested_at,
    case when compact_time is not null then 'compact' when pulled_at is not null then 'iso' else 'unreadable' end
        as stamp_format,
    pulled_at, pulled_at::date as pull_date, count(*) as row_count
from bronze_pulls
group by all
