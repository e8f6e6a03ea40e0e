"""Reference implementations of selected reports in plain DuckDB SQL, used by the tests."""

EXACT_DUPLICATE_GROUPS = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS size,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY size DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size, doc_id = keep_id AS kept, text_sha256
FROM texts
"""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

BENCHMARK_OVERLAP = f"""
WITH items AS (SELECT CAST(item_id AS VARCHAR) AS item_id, {_WORDS_SQL} AS words FROM benchmark),
docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
windows AS (
    SELECT item_id, width, unnest([array_to_string(words[i + 1 : i + width], ' ')
                                   FOR i IN range(len(words) - width + 1)]) AS phrase
    FROM (SELECT *, least(len(words), 10) AS width FROM items WHERE len(words) > 0)
),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
runs AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM places
),
phrases AS (
    SELECT doc_id, place, array_to_string(ahead[1 : width], ' ') AS phrase
    FROM runs JOIN (SELECT DISTINCT width FROM windows) ON width <= len(ahead)
),
hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list_distinct(list(item_id))) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(place, place + width)) AS hit FROM phrases JOIN windows USING (phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""
