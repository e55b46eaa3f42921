-- uses: profile_pulls, bar_fields
select *, count(*) as occurrences
from (
    select 'time_series_daily' as table_name, symbol, ingested_at, date_key, field, raw_value
    from bar_fields where is_refused
    union all
    select 'time_series_daily', symbol, ingested_at, date_key, 'date', date_key
    from bar_fields where price_date is null and field = '1. open'
    union all
    select 'overview', symbol, ingested_at, null, 'MarketCapitalization', cap_text from profile_pulls where is_refused
)
group by all
