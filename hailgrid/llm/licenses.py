"""License detection: find paragraphs that contain license terms and classify their license family.

A multinomial logistic regression over word unigrams and bigrams labels each paragraph as a known
family, as ``unknown`` license terms, or as non-license text. It is trained on augmented copies of
the templates, with a bounded sample of the corpus as background (negative) examples. A holdout set
calibrates the softmax temperature and the confidence threshold below which a family is reported as
unknown. A family is reported only if the paragraph also contains most of one of its templates.

Everything runs in the JVM. The scan is a single projection with the weights embedded as a literal.
"""

import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    concat,
    crc32,
    exp,
    explode,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    percentile,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from hailgrid.llm.columns import nested_literal, let, map_sliding_windows, sanitize_text
from hailgrid.llm.license_templates import HARD_NEGATIVES, OTHER_TERMS, TEMPLATES
from hailgrid.runtime.pinning import with_columns_no_pushdown
from hailgrid.runtime.snapshots import checkpoint

NO_LICENSE = "none"
UNKNOWN = "unknown"

BACKGROUND_PARAGRAPHS = 2000
MIN_SIMILARITY = 0.6

# A paragraph ends after a line that ends a sentence, or before a line without letters or digits.
# Other line breaks are treated as line wrapping.
_PARAGRAPH_BREAK = r"\n(?:(?<=[.!?]\r?\n)|[^\p{L}\p{N}\n]*+\n)"
_WORD_PATTERN = r"[\p{L}\p{N}]+"

_VARIANTS_PER_SEED = 40
_HOLDOUT_MODULUS = 5
_WORD_NOISE_MODULUS = 12
_TEMPERATURES = (0.5, 0.7, 1.0, 1.4, 2.0, 3.0)

# The confidence threshold retains this fraction of correctly classified holdout license examples.
_TARGET_RECALL = 0.98


@dataclass(frozen=True)
class LicenseModel:
    """Classifier with a weight per n-gram and label. ``none`` and ``unknown`` are labels 0, 1."""

    labels: list[str]
    intercepts: list[float]
    weights: Mapping[str, list[float]]
    templates: Mapping[str, Sequence[str]]
    temperature: float = 1.0
    min_confidence: float = 0.0

    def logits(self, ngrams: Column) -> Column:
        """Compute the logit of each label, treating the n-grams as binary features."""
        # Lookups in a map literal are linear scans, so split it into many small hash buckets.
        buckets = [{} for _ in range(2 * len(self.weights) + 1)]
        for feature_id, ngram in enumerate(self.weights):
            buckets[zlib.crc32(ngram.encode()) % len(buckets)][ngram] = feature_id
        index = nested_literal(buckets, "array<map<string, int>>")
        weight_matrix = nested_literal(
            list(self.weights.values()), "array<array<double>>"
        )

        def lookup_feature_id(ngram: Column) -> Column:
            return try_element_at(
                index[(crc32(ngram) % len(buckets)).cast("int")], ngram
            )

        return aggregate(
            array_compact(array_distinct(transform(ngrams, lookup_feature_id))),
            nested_literal(self.intercepts, "array<double>"),
            lambda acc, feature_id: zip_with(
                acc, weight_matrix[feature_id], lambda a, b: a + b
            ),
        )


def _split_paragraphs() -> Column:
    return F.filter(
        split(sanitize_text(), _PARAGRAPH_BREAK), lambda part: part.rlike(r"\S")
    )


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0)


def _bigrams(words: Column) -> Column:
    return map_sliding_windows(
        words, 2, lambda first, second: concat(first, lit(" "), second)
    )


def _ngrams(words: Column) -> Column:
    return let(words, lambda unigrams: concat(unigrams, _bigrams(unigrams)))


def _softmax_probability(logits: Column, logit: Column, temperature: float) -> Column:
    odds = transform(logits, lambda other: exp((other - logit) / temperature))
    return 1 / aggregate(odds, lit(0.0), lambda acc, x: acc + x)


def _top_label(logits: Column) -> Column:
    return (array_position(logits, array_max(logits)) - 1).cast("int")


def _sample_background(docs: DataFrame, limit: int) -> DataFrame:
    """Hash-sample up to ``limit`` paragraphs with no license keywords; return their ``words``."""
    bucket = pmod(xxhash64("doc_id"), lit(max(docs.count(), 1)))
    paragraphs = docs.where(bucket < limit).select(
        explode(_split_paragraphs()).alias("text")
    )
    license_pattern = r"(?i)licen[cs]|copyright|\brights\b|permi(ssion|tted)|public domain|prohibited|gpl|cc0"
    sampled = (
        paragraphs.where(~col("text").rlike(license_pattern))
        .orderBy(xxhash64("text"))
        .limit(limit)
    )
    return sampled.select(_tokenize(col("text")).alias("words"))


def _build_training_examples(seeds: DataFrame, background: DataFrame) -> DataFrame:
    """Build ``label, ngrams, held_out`` rows from background text and ``label, words`` seeds.

    Each seed is augmented into several variants. Most have a few words masked, and every other
    variant is appended to a background paragraph.
    """
    negatives = checkpoint(
        background.coalesce(1).withColumn("at", monotonically_increasing_id())
    )
    augmented = seeds.withColumn(
        "variant", explode(sequence(lit(0), lit(_VARIANTS_PER_SEED - 1)))
    )
    row_hash = xxhash64("words", "variant")
    variant = col("variant")

    def add_noise(word: Column, position: Column) -> Column:
        should_mask = pmod(xxhash64(row_hash, position), lit(_WORD_NOISE_MODULUS)) == 0
        return when(should_mask & (variant >= _VARIANTS_PER_SEED // 4), "_").otherwise(
            word
        )

    augmented = augmented.select(
        "label",
        "variant",
        transform("words", add_noise).alias("notice"),
        when(variant % 2 == 1, pmod(row_hash, lit(max(negatives.count(), 1)))).alias(
            "at"
        ),
    )
    notices = augmented.join(negatives, "at", "left")
    notices = notices.selectExpr(
        "label", "concat(nvl(words, array()), notice) AS words", "variant"
    )
    return notices.union(negatives.select(lit(0), "words", "at")).select(
        "label",
        _ngrams(col("words")).alias("ngrams"),
        (variant % _HOLDOUT_MODULUS == _HOLDOUT_MODULUS - 1).alias("held_out"),
    )


def _calibrate(model: LicenseModel, holdout_df: DataFrame) -> LicenseModel:
    """Select the temperature that minimizes holdout log loss, and its confidence threshold."""
    df = with_columns_no_pushdown(holdout_df, {"logits": model.logits(col("ngrams"))})
    is_correct_family = (df.label > model.labels.index(UNKNOWN)) & (
        _top_label(df.logits) == df.label
    )
    true_label_probs = (
        _softmax_probability(df.logits, df.logits[df.label], t) for t in _TEMPERATURES
    )
    metrics = (
        struct(
            avg(-log(prob)),
            percentile(when(is_correct_family, prob), 1 - _TARGET_RECALL),
        )
        for prob in true_label_probs
    )
    (_, threshold), temperature = min(
        zip(df.agg(*metrics).first(), _TEMPERATURES, strict=True)
    )
    return replace(model, temperature=temperature, min_confidence=threshold or 0.0)


def train_license_model(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    background_paragraphs: int = BACKGROUND_PARAGRAPHS,
) -> LicenseModel:
    """Fit and calibrate the classifier, sampling at most ``background_paragraphs`` from the corpus.

    The vocabulary comes from ``templates`` and the built-in seed texts, so the model size does not
    depend on the corpus, which may be empty.
    """
    texts_by_label = {NO_LICENSE: HARD_NEGATIVES, UNKNOWN: OTHER_TERMS, **templates}
    texts = nested_literal(list(texts_by_label.values()), "array<array<string>>")
    seeds = docs.sparkSession.range(0, 1, 1, 1).select(
        posexplode(texts).alias("label", "texts")
    )
    seeds = seeds.select("label", explode(transform("texts", _tokenize)).alias("words"))
    vectorizer = CountVectorizer(inputCol="ngrams", outputCol="features", binary=True)
    vectorizer = vectorizer.fit(seeds.select(_ngrams(col("words")).alias("ngrams")))

    # The training set is bounded in size, so use one sorted partition for a deterministic fit.
    examples = _build_training_examples(
        seeds, _sample_background(docs, background_paragraphs)
    )
    examples = checkpoint(examples.coalesce(1).sortWithinPartitions("label", "ngrams"))
    estimator = LogisticRegression(
        family="multinomial", regParam=3e-4, standardization=False, maxIter=40
    )
    lr_model = estimator.fit(vectorizer.transform(examples.where("NOT held_out")))
    coefficients = lr_model.coefficientMatrix.toArray().T.round(3).tolist()
    weights = dict(sorted(zip(vectorizer.vocabulary, coefficients, strict=True)))
    intercepts = lr_model.interceptVector.toArray().tolist()
    model = LicenseModel(list(texts_by_label), intercepts, weights, templates)
    return _calibrate(model, examples.where("held_out"))


def _template_similarity(paragraph: Column, templates: Column) -> Column:
    """Return the largest fraction of any template's distinct bigrams found in the paragraph."""

    def max_containment(paragraph_bigrams: Column) -> Column:
        template_bigrams = transform(
            templates, lambda text: array_distinct(_bigrams(_tokenize(text)))
        )
        overlaps = transform(
            template_bigrams,
            lambda bigrams: size(array_intersect(bigrams, paragraph_bigrams)),
        )
        ratios = zip_with(
            overlaps, template_bigrams, lambda n, bigrams: try_divide(n, size(bigrams))
        )
        return coalesce(array_max(ratios), lit(0.0))

    return let(_bigrams(_tokenize(paragraph)), max_containment)


def _build_finding(
    scored: Column, model: LicenseModel, min_similarity: float
) -> Column:
    """Build a calibrated, template-verified finding from a ``paragraph, text, logits`` struct."""
    logits = scored["logits"]
    predicted = nested_literal(model.labels, "array<string>")[_top_label(logits)]
    templates = try_element_at(
        nested_literal(model.templates, "map<string, array<string>>"), predicted
    )
    candidate = struct(
        scored["paragraph"].alias("paragraph"),
        predicted.alias("predicted"),
        _softmax_probability(logits, array_max(logits), model.temperature).alias(
            "confidence"
        ),
        _template_similarity(scored["text"], templates).alias("similarity"),
    )

    def with_family(finding: Column) -> Column:
        meets_thresholds = (finding.confidence >= model.min_confidence) & (
            finding.similarity >= min_similarity
        )
        return finding.withField(
            "family", when(meets_thresholds, finding.predicted).otherwise(UNKNOWN)
        )

    return let(candidate, with_family)


def scan_licenses(
    docs: DataFrame, model: LicenseModel, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Return ``doc_id, n_paragraphs, findings`` for every row, in one pass without a shuffle.

    Each paragraph with license terms produces a finding: its zero-based ``paragraph`` index, the
    ``predicted`` label, its ``confidence``, its template ``similarity``, and the ``family``, which
    is ``unknown`` unless both meet their thresholds. Ties resolve to the first label. Null or blank
    text has no paragraphs, and long text is not truncated. Duplicate rows and null ids are
    preserved, other columns are ignored, and empty input produces empty output.
    """

    def classify(text: Column, index: Column) -> Column:
        logits = model.logits(_ngrams(_tokenize(text)))
        return struct(
            index.alias("paragraph"), text.alias("text"), logits.alias("logits")
        )

    df = with_columns_no_pushdown(
        docs.select("doc_id", "text"), {"all": _split_paragraphs()}
    )
    df = with_columns_no_pushdown(df, {"all": transform("all", classify)})
    matches = F.filter("all", lambda scored: _top_label(scored["logits"]) > 0)
    findings = transform(
        matches, lambda scored: _build_finding(scored, model, min_similarity)
    )
    n_paragraphs = size("all").cast("long")
    return df.select(
        "doc_id", n_paragraphs.alias("n_paragraphs"), findings.alias("findings")
    )
