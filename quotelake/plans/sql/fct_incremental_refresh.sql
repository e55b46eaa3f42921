-- uses: fct_daily_prices, rebuilt_fact
select n.*, if(o.price_date is null, 'inserted', 'updated') as action
from rebuilt_fact n
left join fct_daily_prices o on o.symbol is not distinct from n.symbol and o.price_date = n.price_date
where o is distinct from n
