"""Quality filtering with heuristic text metrics and a likelihood ratio against trusted texts.

Two multinomials over hashed unigrams and bigrams are estimated, one from trusted texts and one from
the raw corpus. A document's score is its mean log ratio between the two: around zero or above for
text similar to the trusted set, and well below zero for text found only in the raw corpus. See Xie
et al., "Data Selection for Language Models via Importance Resampling" (2023).

Everything runs in the JVM. Counting shuffles at most one row per bucket per task, and scoring is a
single projection with the ratio table embedded as a literal.
"""

import math
import re
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    coalesce,
    concat_ws,
    crc32,
    explode,
    flatten,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from hailgrid.llm.columns import nested_literal, let, map_sliding_windows, sanitize_text
from hailgrid.runtime.pinning import with_columns_no_pushdown

N_BUCKETS = 1 << 16

# Punctuation runs are separate tokens and case is preserved, since both are quality signals. Java
# matches an explicit character class with a single lookup, and its whitespace class is ASCII-only.
_PUNCTUATION = re.escape(string.punctuation)
_TOKEN_PATTERN = f"[^{_PUNCTUATION}{string.whitespace}]+|[{_PUNCTUATION}]+"
_WORD_PATTERN = r"\S+"
_SYMBOL_PATTERN = "[#*$%&|<>]"

# An odd multiplier that is small enough not to overflow with a 32-bit hash.
_HASH_MULTIPLIER = 0x61C88647

# Log ratios are quantized to integer multiples of this step so that their sums are exact.
_QUANTIZATION_STEP = 1e-4


@dataclass(frozen=True)
class QualityRules:
    """Inclusive thresholds that a document must meet to pass the quality filter."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.25


def _tokenize() -> Column:
    return regexp_extract_all(sanitize_text(), lit(_TOKEN_PATTERN), 0)


def _bucket(
    n_buckets: int, token_hash: Column, next_hash: Column | None = None
) -> Column:
    """Return a unigram or bigram's bucket. Bigrams reuse token hashes as string hashing is slow."""
    if n_buckets.bit_count() != 1:
        raise ValueError(
            f"the number of buckets must be a power of two, not {n_buckets}"
        )
    if next_hash is not None:
        token_hash = shiftright(token_hash * _HASH_MULTIPLIER, 24).bitwiseXOR(next_hash)
    return token_hash.bitwiseAND(n_buckets - 1)


def _bucket_counts(docs: DataFrame, n_buckets: int) -> list[int]:
    """Count n-grams per bucket. Generators, unlike higher-order functions, stay within codegen."""
    tokenized = docs.select(_tokenize().alias("token"))
    next_tokens = F.slice("token", 2, size("token")).alias("next")
    bigrams = tokenized.select(
        inline(arrays_zip("token", next_tokens)).alias("token", "next")
    )
    bigrams = bigrams.select(*(crc32(name).alias(name) for name in bigrams.columns))
    # A text's last token has no successor. The resulting null bucket is never looked up.
    bucket_ids = array(
        _bucket(n_buckets, bigrams.token),
        _bucket(n_buckets, bigrams.token, bigrams.next),
    )
    buckets = bigrams.select(explode(bucket_ids).alias("bucket"))
    counts = dict(buckets.groupBy("bucket").count().collect())
    return [counts.get(bucket, 0) for bucket in range(n_buckets)]


def fit_log_ratios(
    trusted: DataFrame,
    raw: DataFrame,
    n_buckets: int = N_BUCKETS,
    smoothing: float = 4.0,
) -> list[float]:
    """Compute each bucket's log ratio of trusted to raw probability, using all rows of both inputs.

    The raw counts are scaled to the trusted total before ``smoothing`` is added to both, so
    low-count buckets stay near zero, and every log ratio is zero if there are no trusted texts.
    """
    trusted_counts = _bucket_counts(trusted, n_buckets)
    raw_counts = _bucket_counts(raw, n_buckets)
    scale = sum(trusted_counts) / max(sum(raw_counts), 1)
    return [
        math.log((trusted_count + smoothing) / (scale * raw_count + smoothing))
        for trusted_count, raw_count in zip(trusted_counts, raw_counts, strict=True)
    ]


def _mean_log_ratio(log_ratios: list[float]) -> Column:
    table = nested_literal(
        [round(ratio / _QUANTIZATION_STEP) for ratio in log_ratios], "array<long>"
    )

    def score_token(token_hash: Column, next_hash: Column) -> Column:
        bigram_ratio = table[_bucket(len(log_ratios), token_hash, next_hash)]
        return table[_bucket(len(log_ratios), token_hash)] + coalesce(
            bigram_ratio, lit(0)
        )

    def compute_mean(hashes: Column) -> Column:
        token_scores = zip_with(hashes, F.slice(hashes, 2, size(hashes)), score_token)
        total = aggregate(token_scores, lit(0).cast("long"), lambda acc, x: acc + x)
        return total * _QUANTIZATION_STEP / greatest(2 * size(hashes) - 1, lit(1))

    return let(transform(_tokenize(), crc32), compute_mean)


def _window_hashes(words: Column) -> Column:
    """Return the 64-bit hash of each three-word sliding window."""
    return map_sliding_windows(
        transform(words, lambda word: xxhash64(word)), 3, xxhash64
    )


def _sorted_windows(hashes: Column) -> Column:
    """Return ``hash, start`` structs sorted by hash, or an empty array if all hashes are unique."""
    windows = arrays_zip(hashes, sequence(lit(1), size(hashes)))
    windows = sort_array(windows.cast("array<struct<hash: long, start: int>>"))
    return when(size(array_distinct(hashes)) < size(hashes), windows).otherwise(array())


def _count_repeated_words(windows: Column) -> Column:
    def get_duplicate_starts(window: Column, next_window: Column) -> Column:
        return when(
            window["hash"] == next_window["hash"],
            array(window.start, next_window.start),
        )

    duplicates = zip_with(
        windows, F.slice(windows, 2, size(windows)), get_duplicate_starts
    )
    starts = array_distinct(flatten(array_compact(duplicates)))
    positions = flatten(
        transform(starts, lambda start: array(start, start + 1, start + 2))
    )
    return size(array_distinct(positions))


def _counts(text: Column, words: Column, windows: Column) -> dict[str, Column]:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
        "n_dup_lines": let(lines, lambda arr: size(arr) - size(array_distinct(arr))),
        "n_repeat_words": _count_repeated_words(windows),
    }
    return {name: count.cast("long") for name, count in counts.items()}


def score_quality(
    docs: DataFrame, log_ratios: list[float], rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, text metrics, ``log_ratio`` and two quality flags.

    Words are split on ASCII whitespace. The metrics are ``n_words``, ``word_chars`` (characters in
    words), ``n_symbols`` (any of ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that duplicate an
    earlier line) and ``n_repeat_words`` (words covered by a 3-word window that occurs more than
    once). ``base_failed`` flags too few words or too many repeated words; ``kept`` means that both
    checks pass and the log ratio meets its threshold. Null or empty text has zero for every metric,
    so it fails the minimum word count. Long text is not truncated. Duplicate rows and null ids are
    preserved, other columns are ignored, and empty input produces empty output.
    """
    words = regexp_extract_all("text", lit(_WORD_PATTERN), 0)
    df = with_columns_no_pushdown(
        docs.select("doc_id", sanitize_text().alias("text")), {"words": words}
    )
    df = with_columns_no_pushdown(df, {"windows": _window_hashes(df.words)})
    df = with_columns_no_pushdown(df, {"windows": _sorted_windows(df.windows)})
    metrics = _counts(df.text, df.words, df.windows)
    df = with_columns_no_pushdown(
        df, metrics | {"log_ratio": _mean_log_ratio(log_ratios)}
    )
    df = df.drop("text", "words", "windows")
    is_repetitive = 100 * df.n_repeat_words > rules.max_repeat_percent * df.n_words
    base_failed = (df.n_words < rules.min_words) | is_repetitive
    return df.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (df.log_ratio >= rules.min_log_ratio),
        }
    )
