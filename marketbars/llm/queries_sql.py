"""DuckDB equivalents of the `marketbars.llm.queries` results that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

_FOLDED = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
_WORDS = rf"regexp_extract_all({_FOLDED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
_NON_WHITESPACE = r"[^\x20\x09-\x0D]"


def _word_windows_sql(length: int) -> str:
    """Build a subquery of sliding windows over `docs`: up to `length` words (`ahead`) from each 0-based `first`."""
    return f"""(
    SELECT doc_id, first, list(word) OVER (PARTITION BY doc_id ORDER BY first
                                           ROWS BETWEEN CURRENT ROW AND {length - 1} FOLLOWING) AS ahead
    FROM (SELECT doc_id, unnest(range(len(words))) AS first, unnest(words) AS word FROM docs))"""


BENCHMARK_OVERLAP = f"""
WITH docs AS MATERIALIZED (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS} AS words, least(len(words), 13) AS n FROM benchmark WHERE n > 0),
tests AS (SELECT item_id, n, unnest([words[i:i + n - 1] FOR i IN range(1, len(words) - n + 2)]) AS gram FROM items),
windows AS (SELECT doc_id, first, n, ahead[:n] AS gram FROM {_word_windows_sql(13)}, (SELECT DISTINCT n FROM items)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS ids
    FROM (SELECT doc_id, item_id, unnest(range(first, first + n)) AS word FROM windows JOIN tests USING (n, gram))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)"""

COMMON_LICENSE_NAMES = f"""
WITH docs AS MATERIALIZED (SELECT doc_id, {_WORDS} AS words FROM documents),
places AS (
    SELECT doc_id, first,
           CASE WHEN ahead = ['gnu', 'general', 'public', 'license'] THEN 'gpl'
                WHEN ahead[:2] = ['apache', 'license'] THEN 'apache'
                WHEN ahead[:2] = ['cc', 'by'] THEN 'cc-by'
                WHEN ahead[:2] = ['mit', 'license'] THEN 'mit' END AS label
    FROM {_word_windows_sql(4)})
SELECT doc_id, len(words) AS n_words, count(label) AS n_base, min(first) AS first_word, max(first) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM docs LEFT JOIN (FROM places WHERE label IS NOT NULL) USING (doc_id) GROUP BY ALL"""

TEXT_STATS = f"""
WITH docs AS MATERIALIZED (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '{_NON_WHITESPACE}+') AS words,
           [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '{_NON_WHITESPACE}')] AS lines
    FROM documents),
repeats AS (FROM {_word_windows_sql(3)} WHERE len(ahead) = 3 QUALIFY count(*) OVER (PARTITION BY doc_id, ahead) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT word) AS n
    FROM (SELECT doc_id, unnest(range(first, first + 3)) AS word FROM repeats) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(coalesce(array_to_string(words, ''), '')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM docs LEFT JOIN covered USING (doc_id)"""


def _integer_vectors_sql(table: str, scale: int) -> str:
    """Build a subquery of the valid embedding rows, with `vector` quantised to integers stored as doubles."""
    return f"""(
    SELECT vec_id, label, [floor({scale} * x::DOUBLE) FOR x IN embedding] AS vector FROM {table}
    WHERE vec_id IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding))"""


NEAREST_VECTORS = f"""
WITH vectors AS MATERIALIZED {_integer_vectors_sql("embeddings", 64)},
scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id != v.vec_id WHERE q.vec_id % 20 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 20"""


def training_triples_sql(table: str) -> str:
    """Build a query that mines hard negatives from a table of labelled embeddings."""
    return f"""
WITH vectors AS MATERIALIZED (FROM {_integer_vectors_sql(table, 256)} WHERE label IS NOT NULL),
scored AS MATERIALIZED (
    SELECT a.vec_id AS anchor_id, v.vec_id, a.label = v.label AS alike,
           list_dot_product(a.vector, v.vector)::BIGINT AS score
    FROM vectors a JOIN vectors v ON a.vec_id != v.vec_id WHERE a.vec_id % 100 = 0),
positives AS (
    FROM scored WHERE alike QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5)
SELECT anchor_id, p.vec_id AS positive_id,
       row_number() OVER (PARTITION BY anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id)::INT AS rank,
       n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scored n USING (anchor_id)
WHERE NOT n.alike AND 100 * n.score BETWEEN 80 * p.score AND 100 * p.score QUALIFY rank <= 5"""


TRAINING_TRIPLES = training_triples_sql("embeddings")
