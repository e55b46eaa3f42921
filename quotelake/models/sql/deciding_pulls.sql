-- One profile per ticker and instant, with its attributes also gathered in `state`.
-- uses: profile_pulls
select distinct on (ticker, ingested_at_ts)
    ticker, ingested_at_ts as pulled_at, company_name, sector, industry, exchange, country, currency, market_cap,
    [company_name, sector, industry, exchange, country, currency, market_cap::varchar] as state
from profile_pulls
where not is_refused and ingested_at_ts is not null
order by company_name desc, sector desc, industry desc, exchange desc, country desc, currency desc, market_cap desc
