-- Every bar of every price payload that can be typed.
-- uses: bar_fields
select symbol, price_date, pulled_at as ingested_at_ts,
    max(amount) filter (field = '1. open') as open_price,
    max(amount) filter (field = '2. high') as high_price,
    max(amount) filter (field = '3. low') as low_price,
    max(amount) filter (field = '4. close') as close_price,
    (max(amount) filter (field = '5. volume'))::bigint as volume
from bar_fields
where price_date is not null
group by pull_id, symbol, price_date, pulled_at
having not bool_or(is_refused)
