-- uses: rated_pulls
select table_name, symbol,
    case
        when payload is null then 'invalid_json'
        when list_has_any(json_keys(payload), ['Information', 'Note', 'Error Message']) then 'notice'
        when json(payload) = '{}' then 'empty'
        else 'other_shape'
    end as reason,
    count(*) as payloads, min(pulled_at) as first_pull, max(pulled_at) as last_pull
from rated_pulls
where not is_usable
group by all
