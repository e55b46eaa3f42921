-- The pulls that had been made by the start of July 2024.
-- uses: bronze_pulls
select * from bronze_pulls where pulled_at <= timestamp '2024-07-01'
