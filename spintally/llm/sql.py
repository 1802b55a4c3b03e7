"""Reference implementations for testing the corpus queries expressible in plain DuckDB SQL."""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS line, doc_id, {_WORDS} AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item, {_WORDS} AS words FROM benchmark
), windows AS (
    SELECT item, least(len(words), 10) AS size, unnest([
        array_to_string(words[first:first + 9], ' ')
        FOR first IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM items WHERE len(words) > 0
), places AS (
    SELECT line, unnest(range(1, len(words) - size + 2)) AS start, unnest([
        array_to_string(words[first:first + size - 1], ' ')
        FOR first IN range(1, len(words) - size + 2)]) AS phrase
    FROM docs, (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT line, item, unnest(range(start, start + size)) AS word
    FROM places JOIN windows USING (phrase)
)
SELECT doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM docs LEFT JOIN hits USING (line) GROUP BY line, doc_id, n_words
"""
