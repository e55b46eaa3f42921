-- uses: profile_pulls
select symbol, ticker,
    if(symbol is null, 'no_symbol', if(upper(trim(symbol)) = upper(trim(ticker)), 'spelling', 'other_ticker')) as kind,
    count(*) as pulls, min(ingested_at_ts) as first_pull, max(ingested_at_ts) as last_pull
from profile_pulls
where symbol is null or symbol != ticker
group by all
