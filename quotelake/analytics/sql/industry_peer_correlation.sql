-- uses: industry_correlations
select symbol, (row_number() over (partition by symbol order by round(correlation, 9) desc, peer))::int as "position",
    peer, industry, correlation
from industry_correlations
where peer != symbol
qualify "position" <= 3
