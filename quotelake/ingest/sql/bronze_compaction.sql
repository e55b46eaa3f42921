-- uses: bronze_pulls
select table_name, pulled_at::date as pull_date, sum(copies)::bigint as rows_before, count(*) as rows_after,
    sum(strlen(raw_json))::bigint as payload_bytes
from (select *, count(*) as copies from bronze_pulls group by all)
group by all
