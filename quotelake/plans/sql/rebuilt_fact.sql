-- repeats: fct_daily_prices with bronze_with_new_files as bronze_rows
