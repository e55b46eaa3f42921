-- The overlap of all documents that share a shingle, and the closure of the links. It takes ids to be unique.
with recursive texts as (
    select doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') as words
    from documents
),
sets as (
    select doc_id, list_distinct(list_transform(
        range(1, if(len(words) = 0, 1, greatest(len(words) - 3, 2))), lambda i: array_to_string(words[i:i + 4], ' ')
    )) as shingles
    from texts
),
postings as (select doc_id, len(shingles) as size, unnest(shingles) as shingle from sets),
links as (
    select a.doc_id, b.doc_id as partner
    from postings a join postings b on a.shingle = b.shingle and a.doc_id <> b.doc_id
    group by a.doc_id, b.doc_id, a.size, b.size
    having 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reached as (
    select doc_id, doc_id as other from documents
    union
    select reached.doc_id, partner from reached join links on links.doc_id = other
)
select doc_id, len(shingles) as n_shingles, component_id, coalesce(n_links, 0) as n_links
from sets
join (select doc_id, min(other) as component_id from reached group by doc_id) using (doc_id)
left join (select doc_id, count(*) as n_links from links group by doc_id) using (doc_id)
