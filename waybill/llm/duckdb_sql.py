"""DuckDB reference queries that compute the exact expected output of two corpus jobs for tests."""

_WORDS_EXPR = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_EXPR = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

SUBSTRING_DEDUP = f"""
with split as (select doc_id, {_WORDS_EXPR.format(text="text")} as words from documents),
places as (
    select doc_id, unnest(words) as word, generate_subscripts(words, 1) as place from split
),
windows as (
    select doc_id, place, word,
        case when count(*) over ahead = 13 then string_agg(word, ' ') over ahead end as passage
    from places
    window ahead as (partition by doc_id order by place rows between current row and 12 following)
),
repeated as (
    select *, passage is not null and min(doc_id) over (partition by passage) < doc_id as is_repeat
    from windows
),
judged as (
    select doc_id, place, word,
        bool_or(is_repeat) over (partition by doc_id order by place rows 12 preceding) as removed
    from repeated
)
select doc_id, count(word) as n_words, count(*) filter (removed) as n_removed,
    sha256(coalesce(string_agg(word, ' ' order by place) filter (not removed), '')) as kept_sha256
from documents left join judged using (doc_id)
group by doc_id
"""

NEAR_DUPLICATE_CLASSES = f"""
with recursive split as (select doc_id, {_WORDS_EXPR.format(text=_LOWERCASE_EXPR)} as words from documents),
places as (
    select doc_id, unnest(words) as word, generate_subscripts(words, 1) as place from split
),
shingles as (
    select distinct doc_id, string_agg(word, ' ') over ahead as shingle
    from places
    window ahead as (partition by doc_id order by place rows between current row and 2 following)
    qualify place = 1 or count(*) over ahead = 3
),
sizes as (
    select doc_id, count(shingle) as n_shingles
    from documents left join shingles using (doc_id) group by doc_id
),
shared as (
    select a.doc_id, b.doc_id as other_id, count(*) as common
    from shingles a join shingles b on a.shingle = b.shingle and a.doc_id != b.doc_id
    group by all
),
links as (
    select shared.doc_id, other_id
    from shared join sizes a using (doc_id) join sizes b on b.doc_id = other_id
    where 100 * common >= 90 * (a.n_shingles + b.n_shingles - common)
),
reached(doc_id, origin) as (
    select doc_id, doc_id from documents
    union
    select other_id, origin from reached join links using (doc_id)
)
select doc_id, n_shingles,
    (select min(origin) from reached where reached.doc_id = sizes.doc_id) as component_id,
    (select count(*) from links where links.doc_id = sizes.doc_id) as n_links
from sizes
"""
