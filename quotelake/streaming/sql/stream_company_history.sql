-- uses: dim_company_overview_scd2
select * from dim_company_overview_scd2
