-- uses: opened_files
select table_name, ingested_at, source, function, symbol, raw_json from opened_files where status = 'ok'
