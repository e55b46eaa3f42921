-- uses: stg_overview
select * from stg_overview
