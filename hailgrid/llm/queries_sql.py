"""DuckDB reference SQL for the parts of the corpus queries that SQL can express.

Learned scores and verdicts cannot be computed in SQL, so those columns are omitted.
"""

import string

_LOWERCASE_TEXT_SQL = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_WORD_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"


def _ngrams_sql(table: str, key: str, ngram_size: int) -> str:
    """Build a subquery with the n-gram (``run``) at each offset (``start``) of word list ``w``."""
    return f"""(
    SELECT {key}, start, list(word) OVER (
        PARTITION BY {key} ORDER BY start ROWS BETWEEN CURRENT ROW AND {ngram_size - 1} FOLLOWING) AS run
    FROM (SELECT {key}, unnest(w) AS word, unnest(range(len(w))) AS start FROM {table}))"""


BENCHMARK_DECONTAMINATION = f"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_ALPHANUMERIC_WORD_PATTERN}) AS w FROM documents
),
items AS (
    SELECT item_id::VARCHAR AS item_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_ALPHANUMERIC_WORD_PATTERN}) AS w
    FROM benchmark
),
windows AS (
    SELECT item_id, len(run) AS n, array_to_string(run, ' ') AS run
    FROM {_ngrams_sql("items", "item_id", 10)} WHERE n = 10 OR start = 0
),
runs AS (
    SELECT doc_id, n, start, array_to_string(run[:n], ' ') AS run
    FROM {_ngrams_sql("docs", "doc_id", 10)} JOIN (SELECT DISTINCT n FROM windows) ON n <= len(run)
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           array_to_string(list_sort(list(DISTINCT item_id)), ',') AS item_ids
    FROM (
        SELECT doc_id, item_id, unnest(range(start, start + n)) AS place
        FROM runs JOIN windows USING (n, run)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

# DuckDB has no CRC-32, so the caller must supply a ``folds`` table (``doc_id, held_out``).
UNIGRAM_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, held_out,
           unnest(regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_WORD_PATTERN}) || [' ']) AS token
    FROM documents JOIN folds USING (doc_id)
),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
       (SELECT coalesce(sum(c), 0)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.5e0)
           / (SELECT coalesce(sum(c), 0) + 0.5e0 * (count(*) + 1) FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""

QUALITY_COUNTS = f"""
WITH docs AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, {_WORD_PATTERN}) AS w,
           [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, {_WORD_PATTERN})]
               AS lines
    FROM documents
),
windows AS {_ngrams_sql("docs", "doc_id", 3)},
repeats AS (
    SELECT doc_id, len(list_distinct(flatten(list([start, start + 1, start + 2])))) AS n
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1)
    GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, length(coalesce(array_to_string(w, ''), '')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM docs LEFT JOIN repeats USING (doc_id)
"""
