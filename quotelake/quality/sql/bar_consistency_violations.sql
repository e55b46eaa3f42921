-- uses: stg_daily_prices
select symbol, price_date, rule, open_price, high_price, low_price, close_price, volume
from stg_daily_prices, unnest([
    if(open_price + high_price + low_price + close_price + volume is null, 'missing_value', null),
    if(open_price <= 0 or high_price <= 0 or low_price <= 0 or close_price <= 0, 'nonpositive_price', null),
    if(high_price < low_price, 'high_below_low', null),
    if(low_price <= high_price
        and (open_price not between low_price and high_price or close_price not between low_price and high_price),
        'outside_range', null),
    if(volume < 0, 'negative_volume', null),
    if(price_date not in (select trade_date from trading_days), 'not_trading_day', null)
]) rules(rule)
where rule is not null
