-- Each model's rows and failed checks, whether or not a build would get as far as storing it.
-- uses: model_checks
select model, model in ('stg_daily_prices', 'dim_company_overview_scd2') as feeds_fact,
    case model
        when 'stg_overview' then (select count(*) from stg_overview)
        when 'stg_daily_prices' then (select count(*) from stg_daily_prices)
        when 'dim_company_overview_scd2' then (select count(*) from dim_company_overview_scd2)
        else (select count(*) from fct_daily_prices)
    end as stored_rows,
    (count(*) filter (status = 'error'))::int as errors, (count(*) filter (status = 'warn'))::int as warnings
from model_checks
group by model
