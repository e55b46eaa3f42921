-- The rows of both bronze tables with their pull time, and in `payload` their JSON if it is valid.
-- uses: bronze_rows
with stamped as (
    select *,
        case when regexp_full_match(ingested_at, '\d{8}T([01]\d|2[0-3])[0-5]\d[0-5]\dZ')
            then try_strptime(ingested_at, '%Y%m%dT%H%M%SZ') end as compact_time,
        case when regexp_full_match(ingested_at, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
                || '(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?')
            then try_cast(regexp_replace(ingested_at, '(Z|[+-]\d\d:\d\d)$', '') as timestamp) end as iso_clock,
        regexp_extract(ingested_at, '([+-])(\d\d):(\d\d)$', ['sign', 'hours', 'minutes']) as shift
    from bronze_rows
)
select table_name, ingested_at, source, function, symbol, raw_json, compact_time,
    coalesce(compact_time, iso_clock - to_minutes(coalesce(
        if(shift.sign = '-', -1, 1) * (60 * try_cast(shift.hours as int) + try_cast(shift.minutes as int)), 0
    ))) as pulled_at,
    case when json_valid(raw_json) then raw_json end as payload
from stamped
