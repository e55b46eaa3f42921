-- uses: stg_daily_prices, rebuilt_prices
select n.*,
    case
        when o.price_date is null then 'inserted'
        when (o.open_price, o.high_price, o.low_price, o.close_price, o.volume)
            is distinct from (n.open_price, n.high_price, n.low_price, n.close_price, n.volume) then 'restated'
        when o.ingested_at_ts is distinct from n.ingested_at_ts then 'refreshed'
        else 'unchanged'
    end as action
from rebuilt_prices n
left join stg_daily_prices o on o.symbol is not distinct from n.symbol and o.price_date = n.price_date
