-- The rows of both bronze tables, of the landed responses, and of the raw files that those don't replace.
-- uses: bronze_rows, opened_files, land_raw_envelopes
from bronze_rows
union all
select table_name, ingested_at, source, function, symbol, raw_json
from opened_files anti join land_raw_envelopes using (path)
where status = 'ok'
union all
select split_part(path, '/', 1), ingested_at, source, function, symbol, data
from land_raw_envelopes
where regexp_full_match(path, '(overview|time_series_daily)/[^/]+\.json')
