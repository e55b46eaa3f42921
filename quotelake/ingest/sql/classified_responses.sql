-- Each distinct response with its outcome and the vendor's message.
select * exclude (answer),
    case
        when http_status is null then 'no_answer'
        when http_status >= 400 then 'http_error'
        when answer is null then 'bad_json'
        when json_exists(answer, '$."Error Message"') then 'api_error'
        when json_exists(answer, '$.Note') then 'rate_limit'
        else 'ok'
    end as outcome,
    case outcome
        when 'api_error' then json_value(answer, '$."Error Message"') ->> '$'
        when 'rate_limit' then json_value(answer, '$.Note') ->> '$'
    end as message
from (select distinct *, case when json_valid(body) then body end as answer from api_responses)
