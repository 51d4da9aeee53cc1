"""Score documents by their likelihood under a recurrent language model trained on the corpus.

Text is ASCII-lowercased and split on ASCII whitespace, with one end token per document. Exact counts
of all training words are stored in a table that stays on the cluster. The network has one output for
each of the most frequent words and one out-of-vocabulary (OOV) output for the rest. The OOV
probability is distributed in proportion to the word counts, with one share reserved for unseen
words, so a score is the log probability of the whole text under a single normalized distribution.

Training runs for one epoch. Documents are hash-partitioned into a few phases; in each phase, all
tasks start from the same weights and their trained weights are averaged.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    isnull,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from hailgrid.llm.batches import (
    BATCH_BYTES,
    batch_by_size,
    prepare_workers,
    iter_slices,
    split_words,
    segment_sums,
)
from hailgrid.llm.columns import sanitize_text
from hailgrid.llm.gru import END, Gru, GruSettings
from hailgrid.runtime.skew import salted_join, get_shuffle_partitions
from hailgrid.runtime.snapshots import checkpoint_to_parquet

# Up to this many of the most frequent words are broadcast with their counts. The rest are joined.
SHORTLIST_SIZE = 1 << 18
_BANDS_PER_DOUBLING = 8

# Relative share of documents per phase. Averaging works better from a partially trained model.
PHASES = (1, 3, 12)

# Additive smoothing pseudocount, applied to each word and once to all unseen words combined.
_PRIOR = 0.5

# Token id for words outside the network's vocabulary. The most frequent word has the next id.
_OOV_TOKEN = END + 1

# Number of word count rows that a task pre-aggregates before emitting them.
_COUNT_BATCH_SIZE = 1 << 19

# Tokens per scoring batch, large enough that a long document is scored in parallel with others.
_TOKEN_BATCH_SIZE = 1 << 22

_PARTIAL_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, own_log_counts double, n_other long, other_log_counts double,"
    " rare_words array<string>, network_score double"
)


@dataclass(frozen=True)
class Shortlist:
    """The top training words by descending frequency, their counts, and the end token count."""

    words: pa.Array
    counts: np.ndarray
    n_ends: int

    def own_words(self, settings: GruSettings) -> pa.Array:
        """Return the network's vocabulary, which is small enough for lookups to stay in cache."""
        return pa.concat_arrays([self.words[: settings.n_tokens - _OOV_TOKEN - 1]])


@dataclass(frozen=True)
class CorpusModel:
    """A trained network, with the ``word, count`` table and totals of its training corpus."""

    settings: GruSettings
    weights: np.ndarray
    shortlist: Shortlist
    word_counts: DataFrame
    n_tokens: int
    n_distinct: int

    @property
    def total_mass(self) -> float:
        """The sum of all smoothed token counts, including one pseudocount for unseen words."""
        return self.n_tokens + _PRIOR * (self.n_distinct + 1)

    @property
    def output_masses(self) -> np.ndarray:
        """The smoothed count for each network output."""
        masses = np.zeros(self.settings.n_tokens)
        vocab_masses = self.shortlist.counts[: len(masses) - _OOV_TOKEN - 1] + _PRIOR
        masses[_OOV_TOKEN + 1 :][: len(vocab_masses)] = vocab_masses
        masses[END] = self.shortlist.n_ends + _PRIOR
        masses[_OOV_TOKEN] = max(self.total_mass - masses.sum(), _PRIOR)
        return masses


def _lookup_ranks(words: pa.Array, vocab: pa.Array) -> np.ndarray:
    """Return each word's index in ``vocab``, or -1. Each call builds a hash table of ``vocab``."""
    return pc.index_in(words, vocab).fill_null(-1).to_numpy()


def _tokenize(
    texts: pa.Array, vocab: pa.Array
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the flattened words, their token ids, and the offsets that delimit each text."""
    words, offsets = split_words(pc.ascii_lower(texts))
    return words, _lookup_ranks(words, vocab) + (_OOV_TOKEN + 1), offsets


def _iter_text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Array]:
    return (
        texts
        for batch in batches
        for texts in iter_slices(batch["text"], 2 * BATCH_BYTES)
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial ``word, count`` aggregates. The empty string represents the end token."""

    def count_tokens(texts: pa.Array) -> pa.Table:
        words = split_words(pc.ascii_lower(texts))[0].cast(pa.string())
        tokens = pa.chunked_array([words, pa.repeat("", len(texts))])
        return pa.table(tokens.value_counts().flatten(), ["word", "count"])

    for partial_counts in batch_by_size(
        map(count_tokens, _iter_text_slices(batches)), len, _COUNT_BATCH_SIZE
    ):
        by_word = pa.concat_tables(partial_counts).group_by("word", use_threads=False)
        totals = by_word.aggregate([("count", "sum")])
        yield from totals.rename_columns(["word", "count"]).to_batches()


def _total(batches: Iterable[pa.RecordBatch]) -> np.ndarray | int:
    """Sum the serialized float64 vectors in ``sums``, or return scalar 0 if there are none."""
    return sum(
        np.frombuffer(row) for batch in batches for row in batch["sums"].to_pylist()
    )


def _sum_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if np.ndim(total := _total(batches)):
        yield pa.record_batch({"sums": [total.tobytes()]})


def _train_phase(
    texts: DataFrame, settings: GruSettings, weights: np.ndarray, vocab: pa.Array
) -> np.ndarray:
    """Train from ``weights`` in each task and average the results, weighted by token count."""

    def iter_token_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for text_slice in _iter_text_slices(batches):
            _, token_ids, offsets = _tokenize(text_slice, vocab)
            yield np.insert(token_ids, offsets[1:], END)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = Gru(settings, weights.copy())
        if n_tokens := network.train(iter_token_ids(batches)):
            yield pa.record_batch(
                {"sums": [(np.append(network.weights, 1) * n_tokens).tobytes()]}
            )

    n_reducers = math.isqrt(get_shuffle_partitions(texts.sparkSession))
    task_weights = texts.mapInArrow(train, "sums binary").repartition(n_reducers)
    sums = _total(
        task_weights.mapInArrow(_sum_vectors, "sums binary").toArrow().to_batches()
    )
    return (sums[:-1] / sums[-1]).astype(np.float32) if np.ndim(sums) else weights


def _summarize_word_counts(
    counts: DataFrame, shortlist_size: int
) -> tuple[Shortlist, int, int]:
    """Return the shortlist, total token count and distinct token count of a word count table.

    The shortlist cutoff comes from a histogram with a few hundred log-scale count bands. Taking the
    top-k of every partition instead would collect most of the table in a single task.
    """
    band = floor(log2("count") * _BANDS_PER_DOUBLING)
    end_count = F.sum(when(col("word") == "", col("count")).otherwise(0))
    histogram = (
        counts.groupBy(band).agg(count("*"), F.sum("count"), end_count).collect()
    )
    histogram.sort(reverse=True)
    band_ids, n_words, n_tokens, n_ends = np.array(histogram, np.int64).reshape(-1, 4).T
    top_bands = band_ids[np.cumsum(n_words) <= shortlist_size].tolist()
    top_words = counts.where(band.isin(top_bands) & (col("word") != "")).toArrow()
    top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])
    shortlist = Shortlist(
        top_words["word"].combine_chunks(),
        top_words["count"].to_numpy(),
        int(n_ends.sum()),
    )
    return shortlist, int(n_tokens.sum()), int(n_words.sum())


def train_corpus_model(
    docs: DataFrame,
    settings: GruSettings = GruSettings(),
    phases: Sequence[int] = PHASES,
    shortlist_size: int = SHORTLIST_SIZE,
) -> CorpusModel:
    """Count words and train the network on the full text of every row, including duplicates.

    Empty input returns an untrained model. Word counts are independent of input partitioning. The
    weights do depend on it, but are deterministic across task retries.
    """
    prepare_workers(docs.sparkSession)
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    counts = texts.select("text").mapInArrow(_count_words, "word string, count long")
    counts = checkpoint_to_parquet(
        counts.groupBy("word").agg(F.sum("count").alias("count")), "word-counts"
    )
    shortlist, n_tokens, n_distinct = _summarize_word_counts(counts, shortlist_size)

    model = CorpusModel(settings, np.empty(0), shortlist, counts, n_tokens, n_distinct)
    weights = Gru.from_counts(settings, model.output_masses).weights
    bucket = pmod(xxhash64("doc_id"), lit(sum(phases)))
    for start, end in pairwise([0, *accumulate(phases)]):
        phase_texts = texts.where((bucket >= start) & (bucket < end)).select("text")
        weights = _train_phase(
            phase_texts, settings, weights, shortlist.own_words(settings)
        )
    return replace(model, weights=weights)


def _filter_words(
    mask: np.ndarray, words: pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Return the words selected by ``mask``, as one list per text."""
    indices = np.flatnonzero(mask)
    return pa.ListArray.from_arrays(
        np.searchsorted(indices, offsets), words.take(indices)
    )


def _partial_scores(
    batches: Iterator[pa.RecordBatch], network: Gru, shortlist: Shortlist
) -> Iterator[pa.RecordBatch]:
    """Yield each document's score components, except the counts of words outside the shortlist."""
    vocab = shortlist.own_words(network.settings)
    log_counts = np.append(np.log10(shortlist.counts + _PRIOR), 0)
    end_log_count = math.log10(shortlist.n_ends + _PRIOR)

    def tokenize(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
        words, token_ids, offsets = _tokenize(batch["text"], vocab)
        token_log_counts = log_counts.take(token_ids - (_OOV_TOKEN + 1))
        doc_stats = {
            # Copy the ids, since a view would keep the batch's texts in memory.
            "doc_id": batch["doc_id"].take(np.arange(len(batch))),
            "n_tokens": np.diff(offsets) + 1,
            "own_log_counts": segment_sums(token_log_counts, offsets) + end_log_count,
            "others": _filter_words(token_ids == _OOV_TOKEN, words, offsets),
        }
        return pa.record_batch(doc_stats), np.insert(token_ids, offsets[1:], END)

    for group in batch_by_size(
        map(tokenize, batches), lambda item: len(item[1]), _TOKEN_BATCH_SIZE
    ):
        doc_stats = pa.concat_batches([stats for stats, _ in group])
        tokens = np.concatenate([tokens for _, tokens in group])
        scores = network.log_likelihoods(
            tokens, np.append(0, np.cumsum(doc_stats["n_tokens"]))
        )
        oov_words, offsets = (
            doc_stats["others"].values,
            doc_stats["others"].offsets.to_numpy(),
        )
        ranks = _lookup_ranks(oov_words, shortlist.words)
        yield pa.record_batch(
            {
                **{
                    name: doc_stats[name]
                    for name in ("doc_id", "n_tokens", "own_log_counts")
                },
                "n_other": np.diff(offsets).astype(np.int64),
                "other_log_counts": segment_sums(log_counts.take(ranks), offsets),
                "rare_words": _filter_words(ranks < 0, oov_words, offsets),
                "network_score": scores / math.log(10),
            }
        )


def _rare_word_totals(scored: DataFrame, word_counts: DataFrame) -> DataFrame:
    """For each row with words outside the shortlist, sum their log counts and count unseen ones."""
    words = scored.select("row_no", explode("rare_words").alias("word"))
    log_count = log10(coalesce("count", lit(0)) + _PRIOR)
    return (
        salted_join(words, word_counts, ["word"], "left")
        .groupBy("row_no")
        .agg(
            F.sum(log_count).alias("rare_logs"),
            count_if(isnull("count")).alias("n_unseen"),
        )
    )


def score_documents(docs: DataFrame, model: CorpusModel) -> DataFrame:
    """Return ``doc_id, n_tokens, n_known, base_score, score`` for every row.

    ``score`` is the model's log10 probability of the full text, including its end token, and
    ``base_score`` is the same under the smoothed unigram counts alone. ``n_known`` is the number of
    tokens seen in training. Null or empty text is scored as a single end token, and long text is
    scored without resetting the hidden state. Duplicate rows and null ids are preserved, other
    columns are ignored, and empty input produces empty output.
    """
    settings = model.settings
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.weights, model.shortlist)
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, shortlist = broadcast_model.value
        return _partial_scores(batches, Gru(settings, weights), shortlist)

    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    scored = texts.mapInArrow(score, _PARTIAL_SCORES_SCHEMA)
    # Checkpoint so that the generated row ids are stable across task retries.
    scored = checkpoint_to_parquet(
        scored.withColumn("row_no", monotonically_increasing_id()), "scores"
    )
    rare_totals = _rare_word_totals(scored, model.word_counts)
    df = scored.join(rare_totals, "row_no", "left").fillna(0, ["rare_logs", "n_unseen"])

    oov_log_counts = df.other_log_counts + df.rare_logs
    base_score = (
        df.own_log_counts + oov_log_counts - df.n_tokens * math.log10(model.total_mass)
    )
    log_prob_given_oov = oov_log_counts - df.n_other * math.log10(
        model.output_masses[_OOV_TOKEN]
    )
    return df.select(
        "doc_id",
        "n_tokens",
        (df.n_tokens - df.n_unseen - int(not model.shortlist.n_ends)).alias("n_known"),
        base_score.alias("base_score"),
        (df.network_score + log_prob_given_oov).alias("score"),
    )
