-- The correlation of every symbol with every symbol of its industry, itself included.
-- uses: yearly_series, stg_overview
with members as (select s.*, industry from yearly_series s join stg_overview on ticker = s.symbol)
select a.symbol, b.symbol as peer, industry, corr(a.move, b.move) as correlation
from members a join members b using (industry, trade_date)
group by all
