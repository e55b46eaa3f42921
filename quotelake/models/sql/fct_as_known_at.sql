-- repeats: fct_daily_prices with pulls_known_in_july as bronze_pulls
