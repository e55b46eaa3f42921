-- uses: warehouse_build
with first_run as (
    select *, model = 'fct_daily_prices' and bool_or(feeds_fact and errors + warnings > 0) over () as is_skipped
    from model_summaries
)
select 1 as run, model, if(is_skipped, 'skipped', 'built') as action,
    case when is_skipped then 'skipped' when errors + warnings > 0 then 'error' else 'pass' end as status,
    if(is_skipped, null, stored_rows) as row_count
from first_run
union all
select 2, model, case when status = 'skipped' then 'skipped' when is_skipped then 'built' else 'reused' end,
    status, row_count
from warehouse_build join first_run using (model)
