-- uses: price_bar_history
select * exclude (copies, recency_rank) from price_bar_history where recency_rank = 1
