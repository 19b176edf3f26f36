"""Equivalent DuckDB queries for the jobs that can be expressed in SQL."""

NEAREST_EMBEDDINGS = """
with vectors as (
    select vec_id, list_transform(embedding, lambda x: floor(1024 * x::double)::bigint) as vector
    from (
        select * from embeddings
        where len(list_filter(embedding, lambda x: x is null or not isfinite(x))) = 0
        offset 0
    )
), scores as (
    select q.vec_id as query_id, c.vec_id,
        coalesce(list_sum(list_transform(list_zip(q.vector, c.vector), lambda p: p[1] * p[2])), 0)::bigint as score
    from vectors q join vectors c on q.vec_id % 100 = 0 and q.vec_id <> c.vec_id
)
select query_id, row_number() over (partition by query_id order by score desc, vec_id)::int as rank, vec_id, score
from scores
qualify rank <= 10
"""

REPEATED_SPAN_REPORT = """
with texts as (
    select doc_id, encode(coalesce(text, '')) as bytes from documents
), places as (
    select doc_id, unnest(list_transform(range(1, octet_length(bytes) + 1), lambda i: {
        'place': i, 'byte': hex(bytes[i:i]), 'ahead': if(i + 199 <= octet_length(bytes), bytes[i:i + 199], null)
    }), recursive := true)
    from texts
), starts as (
    select doc_id, place, byte,
        coalesce(ahead in (select ahead from places group by ahead having count(ahead) > 1), false) as is_repeated
    from places
), covered as (
    select *, bool_or(is_repeated) over (partition by doc_id order by place rows 199 preceding) as is_removed
    from starts
), marked as (
    select *, is_removed and not lag(is_removed, 1, false) over (partition by doc_id order by place) as opens_span
    from covered
)
select doc_id, count(place) as n_bytes, count(*) filter (is_removed) as n_removed,
    count(*) filter (opens_span) as n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' order by place) filter (not is_removed), ''))) as kept_sha256
from texts left join marked using (doc_id)
group by doc_id
"""
