-- Every profile payload that names a ticker, typed.
-- uses: bronze_pulls
with fields as (
    select symbol, ingested_at, pulled_at as ingested_at_ts,
        json_value(payload, '$.Symbol') ->> '$' as ticker,
        json_value(payload, '$.Name') ->> '$' as company_name,
        json_value(payload, '$.Sector') ->> '$' as sector,
        json_value(payload, '$.Industry') ->> '$' as industry,
        json_value(payload, '$.Exchange') ->> '$' as exchange,
        json_value(payload, '$.Country') ->> '$' as country,
        json_value(payload, '$.Currency') ->> '$' as currency,
        json_value(payload, '$.MarketCapitalization') ->> '$' as cap_text
    from bronze_pulls
    where table_name = 'overview'
)
select *,
    case when regexp_full_match(cap_text, '\s*[+-]?\d+\s*') then try_cast(cap_text as bigint) end as market_cap,
    cap_text is not null and market_cap is null as is_refused
from fields
where ticker is not null
