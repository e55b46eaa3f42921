-- repeats: fct_daily_prices with bronze_after_landing as bronze_rows
