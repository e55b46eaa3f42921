-- uses: accepted_bars
select *, (row_number() over (
    partition by symbol, price_date
    order by ingested_at_ts desc, open_price desc, high_price desc, low_price desc, close_price desc, volume desc
))::int as recency_rank
from (select *, count(*) as copies from accepted_bars group by all)
