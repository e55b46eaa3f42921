-- The rows of both bronze tables.
select 'overview' as table_name, ingested_at, source, function, symbol, raw_json from bronze_overview
union all
select 'time_series_daily', ingested_at, source, function, symbol, raw_json from bronze_time_series_daily
