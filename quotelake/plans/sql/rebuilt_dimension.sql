-- repeats: dim_company_overview_scd2 with bronze_with_new_files as bronze_rows
