-- Every raw file with its status and, if it is an envelope, its bronze columns.
select path, modified_at, split_part(path, '/', 1) as table_name,
    nullif(array_to_string(list_filter(
        ['_ingested_at', '_source', '_function', '_symbol', 'data'], lambda k: not list_contains(json_keys(envelope), k)
    ), ','), '') as lacking,
    case
        when not regexp_full_match(path, '(overview|time_series_daily)/[^/]+\.json') then 'ignored'
        when json_type(envelope) is distinct from 'OBJECT' then 'malformed'
        when lacking is not null then 'missing_key'
        else 'ok'
    end as status,
    json_value(envelope, '$._ingested_at') ->> '$' as ingested_at,
    json_value(envelope, '$._source') ->> '$' as source,
    json_value(envelope, '$._function') ->> '$' as function,
    json_value(envelope, '$._symbol') ->> '$' as symbol,
    coalesce((envelope -> '$.data')::varchar, 'null') as raw_json
from (select *, case when json_valid(content) then content end as envelope from raw_files)
