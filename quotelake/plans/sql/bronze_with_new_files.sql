-- The rows of both bronze tables together with those of the raw files.
-- uses: bronze_rows, bronze_reload
from bronze_rows union all from bronze_reload
