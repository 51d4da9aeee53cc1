"""Corpus queries with production settings, each exposed as a function of ``(spark, data_dir)``.

A data directory contains ``documents`` (``doc_id, text, lang, source, n_chars``), ``labels`` for a
subset of the documents (``doc_id, quality, toxic``) and ``benchmark`` items (``item_id, text``).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    nullif,
    sha2,
    size,
    sort_array,
    transform,
)

from hailgrid.llm import (
    decontamination,
    language,
    licenses,
    lm_scoring,
    packing,
    quality,
    secret_scan,
    sentence_spans,
    simhash,
    tokens,
)
from hailgrid.llm.columns import in_fold
from hailgrid.runtime.skew import join_lookup
from hailgrid.runtime.snapshots import create_snapshot
from hailgrid.sources.tables import table_path

TOKENIZER = "word_bpe_49k.json"


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table from the data directory."""
    return spark.read.parquet(table_path(data_dir, table))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license families detected in each document and the matching paragraphs."""
    docs = read_corpus(spark, data_dir)
    scanned = licenses.scan_licenses(docs, licenses.train_license_model(docs))
    families = array_join(sort_array(array_distinct("findings.family")), ",")
    return scanned.select(
        "doc_id",
        "n_paragraphs",
        size("findings").cast("long").alias("n_notices"),
        coalesce(nullif(families, lit("")), lit(licenses.NO_LICENSE)).alias("licenses"),
        concat_ws(",", col("findings.paragraph").cast("array<string>")).alias(
            "paragraphs"
        ),
        array_min("findings.confidence").alias("least_confidence"),
        array_min("findings.similarity").alias("least_similarity"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, flagging documents longer than a training sequence."""
    counts = tokens.count_tokens(
        read_corpus(spark, data_dir), tokens.tokenizer_path(TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > packing.SEQUENCE_TOKENS)


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    components = simhash.near_duplicate_components(read_corpus(spark, data_dir))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def packing_report(docs: DataFrame) -> DataFrame:
    """Return the packed position of each chunk, replacing its token ids with a checksum."""
    chunks = packing.chunk_documents(docs, tokens.tokenizer_path(TOKENIZER))
    return packing.pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document chunk."""
    return packing_report(read_corpus(spark, data_dir))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus from each document."""
    return sentence_spans.remove_duplicate_spans(read_corpus(spark, data_dir))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding one of four folds out of training."""
    docs = read_corpus(spark, data_dir)
    held_out = in_fold(4, 2)
    model = language.train_language_model(docs.where(~held_out))
    predictions = language.identify_languages(docs, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _format_spans(findings: Column) -> Column:
    spans = transform(findings, lambda f: concat_ws(":", f.kind, f.start, f.end))
    return array_join(spans, ",")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of the plaintext ones."""
    scanned = secret_scan.scan_secrets(read_corpus(spark, data_dir))
    plaintext_findings = F.filter("findings", lambda f: size(f.encodings) == 0)

    def count_findings(kind: str) -> Column:
        return size(F.filter(plaintext_findings, lambda f: f.kind == kind)).cast("long")

    return scanned.select(
        "doc_id",
        *(
            count_findings(kind).alias(f"n_{kind}")
            for kind in ("assign", "access", "hex")
        ),
        sha2(_format_spans(plaintext_findings), 256).alias("base_sha256"),
        _format_spans(col("findings")).alias("spans"),
    )


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, holding one of five folds out of training."""
    docs = read_corpus(spark, data_dir)
    held_out = in_fold(5, 1)
    model = lm_scoring.train_corpus_model(docs.where(~held_out))
    return lm_scoring.score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and verdicts, using good, non-toxic documents as the reference."""
    docs = read_corpus(spark, data_dir)
    labels = read_corpus(spark, data_dir, "labels")
    trusted_ids = (
        labels.where("quality = 1 AND toxic IS DISTINCT FROM 1")
        .select("doc_id")
        .distinct()
    )
    trusted = join_lookup(
        docs.select("doc_id", "text"),
        create_snapshot(trusted_ids),
        ["doc_id"],
        "left_semi",
    )
    scored = quality.score_quality(docs, quality.fit_log_ratios(trusted, docs))
    return scored.select(*scored.drop("log_ratio").columns, "log_ratio")


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, and hash the matched item ids."""
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return decontamination.find_contamination(
        read_corpus(spark, data_dir), benchmark
    ).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )
