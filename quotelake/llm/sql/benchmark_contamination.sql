-- Every window of every item compared with every run of as many words in every document.
with texts as (
    select is_item, id, row_number() over () as row_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') as words
    from (select false as is_item, doc_id as id, text from documents union all select true, item_id, text from benchmark)
),
lengths as (select list(distinct least(len(words), 10)) as sizes from texts where is_item and len(words) > 0),
sized as (
    select *, unnest(if(is_item, [least(len(words), 10)], (select sizes from lengths))) as size
    from texts where len(words) > 0
),
windows as (
    select is_item, id, row_id, size, unnest(range(1, len(words) - size + 2)) as place,
        unnest(list_transform(range(1, len(words) - size + 2), lambda i: array_to_string(words[i:i + size - 1], ' ')))
            as passage
    from sized
),
hits as (
    select d.row_id, i.id::varchar as item, unnest(range(d.place, d.place + d.size)) as word
    from windows d join windows i using (passage)
    where i.is_item and not d.is_item
),
found as (
    select row_id, count(distinct word) as n_hit, list_sort(list_distinct(list(item))) as items from hits group by row_id
)
select id as doc_id, len(words) as n_words, coalesce(n_hit, 0) as n_hit, coalesce(len(items), 0) as n_items,
    sha256(coalesce(array_to_string(items, ','), '')) as items_sha256, found.n_hit is not null as contaminated
from texts left join found using (row_id)
where not is_item
