-- uses: profile_pulls
select distinct on (ticker) * exclude (cap_text, is_refused)
from profile_pulls
where not is_refused
order by ingested_at_ts desc, company_name desc, sector desc, industry desc, exchange desc, country desc,
    currency desc, market_cap desc, symbol desc, ingested_at desc
