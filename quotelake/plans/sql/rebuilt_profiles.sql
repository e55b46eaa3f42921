-- repeats: stg_overview with bronze_with_new_files as bronze_rows
