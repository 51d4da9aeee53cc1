"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every labelled text; each task emits only its non-zero counts.
The model is a languages-by-buckets matrix of log probabilities, which is broadcast. Scoring treats
a slice of texts as a sparse matrix of bucket indices and multiplies it by the model matrix.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hailgrid.llm.batches import (
    map_slices,
    prepare_workers,
    iter_slices,
    struct_array,
    segment_sums,
)
from hailgrid.llm.columns import expand_struct, sanitize_text
from hailgrid.runtime.snapshots import checkpoint

UNDETERMINED = "und"
MAX_ORDER = 3
BUCKET_BITS = 16
MIN_SCORE = 0.5

# Maximum size of the model matrix: 256 languages at the default number of buckets.
MAX_MODEL_ENTRIES = 1 << 24

_SPACE = ord(" ")
_MULTIPLIER = np.uint32(0x9E3779B1)
_find_letter = regex.compile(r"\p{L}").search


@cache
def _build_case_fold_table() -> np.ndarray:
    """Build a code point table that lower-cases letters and marks, and maps the rest to a space."""
    table = np.full(0x110000, _SPACE, np.uint32)
    all_chars = (
        np.arange(len(table), dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    for match in regex.finditer(r"[\p{L}\p{M}]+", all_chars):
        table[match.start() : match.end()] = [
            ord(letter.lower()[0]) for letter in match[0]
        ]
    return table


def hashed_ngrams(
    texts: list[str], max_order: int, bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram order, yield the hash buckets of all n-grams and the per-text bounds.

    Text is lower-cased, and everything between or around words collapses to a single space.
    """
    padded = "".join(f" {text} " for text in texts)
    codes = _build_case_fold_table().take(
        np.frombuffer(padded.encode("utf-32-le"), "<u4")
    )
    bounds = np.cumsum([0, *(len(text) + 2 for text in texts)])
    keep_mask = codes != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[bounds[:-1]] = True
    codes = codes[keep_mask]
    lengths = segment_sums(keep_mask, bounds, np.int64)

    ends = np.cumsum(lengths)
    valid_mask = np.ones(len(codes), bool)
    hashes = np.zeros_like(codes)
    for offset in range(max_order):
        hashes = (hashes ^ (hashes >> 15) ^ np.roll(codes, -offset)) * _MULTIPLIER
        buckets = (hashes[valid_mask] >> (32 - bits)).astype(np.intp)
        yield buckets, np.cumsum([0, *np.maximum(lengths - offset, 0)])
        valid_mask[(ends - 1 - offset)[lengths > offset]] = False


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model: sorted languages, their log priors and per-bucket log probabilities."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    max_order: int
    bits: int

    def predict(self, batch: pa.Array) -> pa.StructArray:
        """Return the most likely language of each text, with its posterior probability."""
        texts = batch.to_pylist()
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            log_joint = np.repeat(self.log_priors[:, None], len(texts), axis=1)
            for buckets, bounds in hashed_ngrams(texts, self.max_order, self.bits):
                log_joint += [
                    segment_sums(row.take(buckets), bounds)
                    for row in self.log_probabilities
                ]
            has_letter = np.array([bool(_find_letter(text)) for text in texts])
            log_joint = log_joint[:, has_letter]
            labels[has_letter] = np.array(self.languages, object)[
                log_joint.argmax(axis=0)
            ]
            scores[has_letter] = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(
                axis=0
            )
        return struct_array(lang_pred=pa.array(labels, pa.string()), score=scores)


def _check_model_size(n_languages: int, bits: int) -> None:
    if n_languages << bits > MAX_MODEL_ENTRIES:
        raise ValueError(
            f"{n_languages} or more languages are too many for {bits} bucket bits"
        )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], max_order: int, bits: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's ``lang, bucket, n`` counts. An extra final bucket counts documents."""
    counts = defaultdict(lambda: np.zeros((1 << bits) + 1, np.int64))
    for batch in batches:
        offset = 0
        for text_slice in iter_slices(batch["text"]):
            labels = batch["lang"].slice(offset, len(text_slice))
            offset = offset + len(text_slice)
            for lang in labels.unique().to_pylist():
                texts = text_slice.filter(pc.equal(labels, lang)).to_pylist()
                counts[lang][-1] += len(texts)
                _check_model_size(len(counts), bits)
                for buckets, _ in hashed_ngrams(texts, max_order, bits):
                    counts[lang][:-1] += np.bincount(buckets, minlength=1 << bits)
    for lang, row in counts.items():
        nonzero = np.flatnonzero(row)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(nonzero)),
                "bucket": nonzero,
                "n": row[nonzero],
            }
        )


def train_language_model(
    docs: DataFrame,
    max_order: int = MAX_ORDER,
    bits: int = BUCKET_BITS,
    smoothing: float = 0.01,
) -> LanguageModel:
    """Train on the full ``text`` of every row with a non-null ``lang``, including duplicates.

    ``smoothing`` is the fraction of each language's probability mass spread over all buckets.
    """
    prepare_workers(docs.sparkSession)
    labelled = docs.where(col("lang").isNotNull())
    labelled = labelled.select(
        col("lang").cast("string"), sanitize_text().alias("text")
    )
    count_partition = partial(_count_ngrams, max_order=max_order, bits=bits)
    partial_counts = labelled.mapInArrow(
        count_partition, "lang string, bucket long, n long"
    )
    totals = checkpoint(
        partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    )
    lang_rows = totals.select("lang").distinct().take((MAX_MODEL_ENTRIES >> bits) + 1)
    languages = tuple(sorted(row.lang for row in lang_rows))
    _check_model_size(len(languages), bits)

    table = totals.toArrow()
    counts = np.zeros((len(languages), (1 << bits) + 1))
    lang_idx = pc.index_in(table["lang"], pa.array(languages, pa.string())).to_numpy()
    counts[lang_idx, table["bucket"].to_numpy()] = table["n"].to_numpy()
    n_docs = counts[:, -1]
    ngram_counts = counts[:, :-1]
    freqs = ngram_counts / np.maximum(ngram_counts.sum(axis=1, keepdims=True), 1)
    log_probabilities = np.log(
        (1 - smoothing) * freqs + smoothing / (1 << bits), dtype=np.float32
    )
    log_priors = np.log(n_docs / n_docs.sum())
    return LanguageModel(languages, log_priors, log_probabilities, max_order, bits)


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast(model)
    schema = "struct<lang_pred: string, score: double>"
    return map_slices(lambda texts: broadcast_model.value.predict(texts), schema)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id, lang_pred, score`` for every row, predicted from its text alone.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the model
    was trained without labels. Ties go to the first language in sort order. Long texts are not
    truncated. Duplicate rows and null ids are kept, other columns are ignored, and empty input
    returns no rows.
    """
    return docs.select(
        "doc_id", expand_struct(_predict_language(docs.sparkSession, model))
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows that contain a letter and whose predicted language scores at least ``min_score``.

    A model trained without labels can't score languages, so it drops only texts without letters.
    Duplicate rows are kept or dropped together, and all columns pass through unchanged.
    """
    if not model.languages:
        return docs.where(sanitize_text().rlike(r"\p{L}"))
    score = _predict_language(docs.sparkSession, model)["score"]
    return docs.where(score >= max(min_score, np.finfo(float).tiny.item()))
