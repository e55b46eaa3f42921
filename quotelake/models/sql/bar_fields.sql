-- One row per bar and field of every price payload, as written and typed.
-- uses: bronze_pulls
with payloads as (
    select row_number() over () as pull_id, symbol, ingested_at, pulled_at,
        payload -> '$."Time Series (Daily)"' as series
    from bronze_pulls
    where table_name = 'time_series_daily' and json_type(payload, '$."Time Series (Daily)"') = 'OBJECT'
),
bars as (
    select * exclude (series), unnest(json_keys(series)) as date_key, unnest(series -> '$.*') as bar from payloads
),
texts as (
    select * exclude (bar), json_value(bar, '$."' || field || '"') ->> '$' as raw_value
    from bars, unnest(['1. open', '2. high', '3. low', '4. close', '5. volume']) fields(field)
)
select *,
    case when regexp_full_match(date_key, '\d{4}-\d\d-\d\d') then try_cast(date_key as date) end as price_date,
    case
        when field = '5. volume'
            then if(regexp_full_match(raw_value, '\s*[+-]?\d+\s*'), try_cast(raw_value as bigint), null)
        when regexp_full_match(raw_value, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
            then try_cast(raw_value as decimal(38, 9))
    end as amount,
    raw_value is not null and amount is null as is_refused
from texts
