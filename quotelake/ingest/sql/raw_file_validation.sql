-- uses: opened_files
select path, status, if(status = 'missing_key', lacking, null) as missing_keys,
    if(status = 'ok', coalesce(path = lower(function) || '/' || symbol || '_' || ingested_at || '.json', false), null)
        as path_matches
from opened_files
