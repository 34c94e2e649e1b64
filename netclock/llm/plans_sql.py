"""DuckDB reference queries for the corpus plans that can be expressed in SQL."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

_LOWERED = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
_TEN_WORDS = "order by word_no rows between current row and 9 following"

BENCHMARK_OVERLAP = f"""
with docs as (select doc_id, {_WORDS} as words from documents),
items as (select row_number() over () as item_no, item_id, {_WORDS} as words from benchmark),
passages as (
    select *, string_agg(word || ' ', '') over (partition by doc_id {_TEN_WORDS}) as passage
    from (select doc_id, unnest(words) as word, generate_subscripts(words, 1) as word_no from docs)
),
windows as (
    select *, string_agg(word || ' ', '') over (partition by item_no {_TEN_WORDS}) as passage
    from (select item_no, item_id, len(words) as item_words, least(len(words), 10) as size,
                 unnest(words) as word, generate_subscripts(words, 1) as word_no from items)
    qualify word_no + size - 1 <= item_words
),
occurrences as (
    select doc_id, item_id, p.word_no, size from passages p join windows w using (passage)
    union all
    select doc_id, item_id, p.word_no, size from passages p join windows w using (word)
    where size < 10 and starts_with(p.passage, w.passage)
),
hits as (
    select doc_id, count(distinct hit_word) as n_hit, list_sort(list_distinct(list(item_id::varchar))) as item_ids
    from (select doc_id, item_id, unnest(range(word_no, word_no + size)) as hit_word from occurrences) group by doc_id
)
select doc_id, len(words) as n_words, coalesce(hits.n_hit, 0) as n_hit, coalesce(len(item_ids), 0) as n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) as items_sha256, hits.n_hit is not null as contaminated
from docs left join hits using (doc_id)"""

BENCHMARK_MATCHES = f"""
with docs as (select doc_id, {_WORDS} as words, len(words) as n from documents),
totals as (select count(*) as all_docs, sum(n)::bigint as all_terms from docs where n > 0),
postings as (
    select *, count(*) as tf, count(*) over (partition by term) as df
    from (select doc_id, n, unnest(words) as term from docs) group by doc_id, n, term
),
scores as (
    select item_id, doc_id,
           sum(floor(1000 * ln((2 * all_docs + 2) / (2 * df + 1)))::bigint
               * (1000000000 * tf // (1000 * tf + 8 * (10 + 90 * n * all_docs // all_terms))))::bigint as score
    from (select distinct item_id, unnest({_WORDS}) as term from benchmark) join postings using (term), totals
    group by item_id, doc_id
)
select item_id, (row_number() over (partition by item_id order by score desc, doc_id))::int as rank, doc_id, score
from scores where score > 0 qualify rank <= 10"""

CHAT_PERSPECTIVES = r"""
with messages as (select distinct conv_id, turn, role, coalesce(text, '') as text from conversations),
numbered as (
    select *, row_number() over (partition by conv_id order by turn nulls last, role nulls first, text) - 1 as place
    from messages
),
segments as (
    select m.conv_id, speaker, place as message_no,
           case when m.role = speaker then 'assistant' when m.role = 'system' then 'system' else 'user' end as part,
           if(part = 'user', ' name=' || regexp_replace(coalesce(m.role, 'unknown'), '\s', '_', 'g'), '') as name,
           regexp_replace(text, '<(\|im_(start|end)\|>)', '< \1', 'g') || '<|im_end|>' as body,
           '<|im_start|>' || part || name || chr(10) || body || chr(10) as segment
    from numbered m join (select distinct conv_id, role as speaker from numbered where role != 'system') s
        on m.conv_id is not distinct from s.conv_id
)
select conv_id, speaker, message_no, part as role, stop - length(segment) as start, segment as text,
       if(part = 'assistant', stop - 1 - length(body), null) as loss_start,
       if(part = 'assistant', stop - 1, null) as loss_end
from (select *, (sum(length(segment)) over (partition by conv_id, speaker order by message_no))::bigint as stop
      from segments)"""
