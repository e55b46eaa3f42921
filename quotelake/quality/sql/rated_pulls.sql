-- Every bronze row, and whether a model can use its payload.
-- uses: bronze_pulls
select *, if(
    table_name = 'overview',
    (json_value(payload, '$.Symbol') ->> '$') is not null,
    coalesce(len(json_keys(payload, '$."Time Series (Daily)"')) > 0, false)
) as is_usable
from bronze_pulls
