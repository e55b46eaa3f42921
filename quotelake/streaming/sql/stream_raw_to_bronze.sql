-- uses: bronze_reload
select * from bronze_reload
