-- uses: model_summaries
select model,
    case
        when is_skipped then 'skipped' when errors > 0 then 'error' when warnings > 0 then 'warn' else 'pass'
    end as status,
    if(is_skipped, null, stored_rows) as row_count,
    if(is_skipped, null, errors) as error_checks,
    if(is_skipped, null, warnings) as warn_checks
from (
    select *, model = 'fct_daily_prices' and bool_or(feeds_fact and errors > 0) over () as is_skipped
    from model_summaries
)
