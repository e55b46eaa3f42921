-- uses: industry_correlations
with recursive edges as (select * from industry_correlations where round(correlation, 9) >= 0.8),
reach (symbol, other) as (
    select symbol, peer from edges union select r.symbol, e.peer from reach r join edges e on e.symbol = r.other
)
select symbol, industry, cluster_id, cluster_size, links
from (select symbol, min(other) as cluster_id, count(*) as cluster_size from reach group by symbol)
join (select symbol, industry, count(*) - 1 as links from edges group by all) using (symbol)
