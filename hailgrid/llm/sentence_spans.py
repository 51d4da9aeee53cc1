"""Deduplicate passages by matching windows of consecutive sentences.

A span starts at every sentence. Spans are shuffled as hashes rather than text. An aggregation finds
the first occurrence of each, without skew even if a passage appears in a third of all documents,
and a salted join flags the duplicates. Sentences covered by a flagged span are then removed.

A passage that is pasted between two long sentences or lacks punctuation contains no complete
sentence window. A fallback word window is used wherever that can happen. It is selected by content
alone, so every occurrence of the passage produces the same window.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, chain, compress, pairwise

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    lit,
    struct,
    udf,
)

from hailgrid.llm.batches import map_texts
from hailgrid.llm.columns import expand_struct, sanitize_text
from hailgrid.runtime.skew import salted_join
from hailgrid.runtime.snapshots import checkpoint_to_parquet

# A sentence ends at a line break or terminal punctuation and includes its trailing whitespace.
# The pattern starts with a single character class so the search can skip other characters quickly.
_SENTENCE_END = re.compile(r"""[.!?…\n。！？](?:(?<=[\n。！？])\s*|["'”’»)\]]*\s+)""")
_WORD_PATTERN = re.compile(r"\s*\S+\s*")

# Half-open range [start, end) of word offsets within a text.
WordRange = tuple[int, int]

_SPANS_SCHEMA = "array<struct<hash: long, check: int, start: int, end: int>>"
_DEDUPED_TEXT_SCHEMA = (
    "struct<text: string, n_sentences: long, n_removed: long, removed_chars: long>"
)


@dataclass(frozen=True)
class SpanRule:
    """Thresholds that determine the size of a span.

    A span normally covers ``sentences`` sentences. It is extended until it has ``min_words``, since
    short sentences repeat by chance, and ends early once it has ``enough_words``, so passages of
    one or two very long sentences are also detected. Any ``passage_words`` consecutive words
    contain a span: if no sentence window fits, a fallback window of ``enough_words`` words is used.
    """

    sentences: int = 3
    min_words: int = 15
    enough_words: int = 30
    passage_words: int = 50

    def __post_init__(self) -> None:
        if not 1 <= self.min_words <= self.enough_words <= self.passage_words:
            raise ValueError("need 1 <= min_words <= enough_words <= passage_words")


def split_sentences(text: str) -> list[str]:
    """Split text into sentences that concatenate back to the original."""
    bounds = [0, *(match.end() for match in _SENTENCE_END.finditer(text)), len(text)]
    return [text[start:end] for start, end in pairwise(bounds) if start < end]


def _sentence_windows(word_offsets: list[int], rule: SpanRule) -> Iterator[WordRange]:
    """Yield the window starting at each sentence, given the sentences' word offsets."""
    end = 0
    for start, start_offset in enumerate(word_offsets):
        while word_offsets[end] - start_offset < (
            rule.enough_words if end - start < rule.sentences else rule.min_words
        ):
            end += 1
            if end == len(word_offsets):
                return
        yield start_offset, word_offsets[end]


def _fallback_windows(
    words: list[str], windows: list[WordRange], rule: SpanRule
) -> Iterator[WordRange]:
    """Yield fallback windows for passages with no sentence window strictly inside them.

    Each passage uses the window whose first word is lexicographically smallest.
    """
    max_offset = rule.passage_words - rule.enough_words
    scan_start = 0
    start = -1
    for window_start, window_end in [*windows, (len(words), len(words))]:
        for passage_start in range(
            scan_start, min(window_start, window_end - rule.passage_words + 1)
        ):
            max_start = passage_start + max_offset
            if passage_start == scan_start or start < passage_start:
                start = words.index(
                    min(words[passage_start : max_start + 1]), passage_start
                )
            elif words[max_start] < words[start]:
                start = max_start
            else:
                continue
            yield start, start + rule.enough_words
        scan_start = window_start


def spans_of(
    text: str, rule: SpanRule
) -> list[tuple[int | None, int | None, int, int]]:
    """Return a two-part 96-bit hash and the start and end word offsets of each distinct span.

    Span comparison ignores case and whitespace. Duplicates within the same text need no corpus
    lookup, so they are appended as merged ranges with null hashes.
    """
    sentences = list(filter(None, map(str.split, split_sentences(text.lower()))))
    words = list(chain.from_iterable(sentences))
    windows = list(_sentence_windows([0, *accumulate(map(len, sentences))], rule))
    unique_spans, duplicates = {}, []
    for start, end in sorted({*windows, *_fallback_windows(words, windows, rule)}):
        digest = xxhash.xxh3_128_intdigest(" ".join(words[start:end]).encode())
        if digest not in unique_spans:
            unique_spans[digest] = (
                (digest >> 64) - 2**63,
                digest % 2**32 - 2**31,
                start,
                end,
            )
        elif duplicates and start <= duplicates[-1][1]:
            duplicates[-1][1] = max(duplicates[-1][1], end)
        else:
            duplicates.append([start, end])
    return [
        *unique_spans.values(),
        *((None, None, start, end) for start, end in duplicates),
    ]


def cut_spans(text: str, spans: list | None) -> tuple[str, int, int, int]:
    """Remove the words in ``spans``; return text and counts as in ``remove_duplicate_spans``."""
    sentences = split_sentences(text)
    if not spans:
        return text, len(sentences), 0, 0
    keep_mask = bytearray([True]) * len(text)
    for start, end in spans:
        keep_mask[start:end] = bytes(end - start)
    parts, offset = [], 0
    for sentence in sentences:
        mask = keep_mask[offset : (offset := offset + len(sentence.split()))]
        part = (
            sentence
            if all(mask)
            else "".join(compress(_WORD_PATTERN.findall(sentence), mask))
        )
        parts.append(part)
    deduped = "".join(parts)
    return (
        deduped,
        len(sentences),
        sum(map(str.__ne__, parts, sentences)),
        len(text) - len(deduped),
    )


def _row_key() -> list[Column]:
    """Return key columns that order and identify documents, even with null or duplicate ids."""
    return [
        coalesce(col("doc_id").cast("long"), lit(2**63 - 1)).alias("place"),
        F.hash(sanitize_text()).alias("version"),
    ]


def find_duplicate_spans(docs: DataFrame, rule: SpanRule) -> DataFrame:
    """Return ``place, version, start, end`` for spans that also occur earlier in the corpus."""
    exploded_spans = inline(map_texts(partial(spans_of, rule=rule), _SPANS_SCHEMA))
    all_spans = checkpoint_to_parquet(
        docs.select(*_row_key(), exploded_spans), "sentence-spans"
    )
    spans = all_spans.where("hash IS NOT NULL")
    intra_doc_duplicates = all_spans.where("hash IS NULL")
    join_keys = ["hash", "check"]
    position = struct("place", "version", "start")
    counts = spans.groupBy(*join_keys).agg(
        F.min(position).alias("first"), count("*").alias("n")
    )
    repeated = checkpoint_to_parquet(counts.where("n > 1").drop("n"), "repeated-spans")
    duplicates = salted_join(spans, repeated, join_keys, "inner").where(
        position != col("first")
    )
    return duplicates.drop("first").unionByName(intra_doc_duplicates).drop(*join_keys)


def remove_duplicate_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove sentences covered by a span seen earlier in the same or another document.

    Returns ``doc_id``, the remaining ``text``, ``n_sentences`` (before removal), ``n_removed``
    (sentences) and ``removed_chars``. A sentence partially covered by a fallback window counts as
    removed but keeps its other words. Only duplicated words are removed, and no verbatim duplicate
    of ``rule.passage_words`` words remains intact, regardless of sentence boundaries.

    Documents are ordered by ``doc_id``, nulls last, with ties broken by a hash of the text. Rows
    with the same id and text are treated as one document and get the same result. Text too short
    for a span is unchanged, and null text becomes an empty string. Other columns are ignored, and
    empty input yields empty output.
    """
    doc_spans = find_duplicate_spans(docs, rule).groupBy("place", "version")
    doc_spans = doc_spans.agg(collect_set(array("start", "end")).alias("spans"))
    texts = docs.select("doc_id", sanitize_text().alias("whole"), *_row_key())
    cut_spans_udf = udf(cut_spans, _DEDUPED_TEXT_SCHEMA, useArrow=True)
    joined = texts.join(doc_spans, ["place", "version"], "left")
    return joined.select("doc_id", expand_struct(cut_spans_udf("whole", "spans")))
