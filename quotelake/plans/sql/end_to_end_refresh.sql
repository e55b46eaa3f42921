-- uses: fact_after_landing
from fact_after_landing where not exists (from fact_after_landing where symbol is null or close_price is null)
