"""DuckDB versions of the corpus queries expressible in SQL, used as a reference in tests."""

EXACT_DUPLICATES = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER by_claim AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER by_claim = 1 AS kept, sha256(content) AS text_sha256
FROM normalised
WINDOW by_claim AS (PARTITION BY content ORDER BY code_points DESC, doc_id NULLS LAST)
"""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP = f"""
WITH docs AS MATERIALIZED (SELECT row_number() OVER () AS doc, doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_WORDS} AS words, least(len(words), 10) AS width FROM benchmark),
windows AS (
    SELECT item_id, width,
           unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM items WHERE width > 0
),
tokens AS (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
onward AS (
    SELECT doc, place, list(word) OVER (
        PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 11 FOLLOWING) AS words
    FROM tokens
),
candidates AS MATERIALIZED (
    SELECT DISTINCT doc, place, words, item_id, width, phrase
    FROM (SELECT *, unnest(words[2:4] || ['']) AS soon FROM onward)
    JOIN windows ON words[1] = phrase[1] AND soon = coalesce(phrase[2], '')
    WHERE list_has_all(words, phrase)
),
hits AS (
    SELECT doc, item_id, unnest(range(place, place + width)) AS hit
    FROM candidates WHERE words[1:width] = phrase
),
near AS (
    SELECT doc, item_id FROM candidates, range(2, 13) one(a), range(2, 13) other(b)
    WHERE a < b AND (words[1:a - 1] || words[a + 1:b - 1] || words[b + 1:])[1:width] = phrase
    EXCEPT SELECT doc, item_id FROM hits
),
totals AS (
    SELECT doc, count(DISTINCT hit) AS n_hit,
           list_sort(list_distinct(list(item_id::VARCHAR))) AS names
    FROM hits GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(names), 0) AS n_items,
       sha256(coalesce(array_to_string(names, ','), '')) AS items_sha256,
       totals.doc IS NOT NULL AS contaminated,
       (SELECT count(item_id) FROM near WHERE near.doc = docs.doc) AS n_near_items
FROM docs LEFT JOIN totals ON docs.doc = totals.doc
"""
