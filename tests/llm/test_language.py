"""Tests for language identification: held-out accuracy and an unhashed naive Bayes reference."""

import math
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from hailgrid.llm import language, queries
from hailgrid.runtime.session import create_small_df


def train_model(spark, examples, **settings):
    train_df = create_small_df(spark, examples, "text string, lang string")
    return language.train_language_model(train_df, **settings)


def reference_ngrams(text):
    padded = " ".join(["", *re.findall(r"[^\W\d_]+", text.lower()), ""])
    return [padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)]


def test_scores_match_naive_bayes_posteriors(spark):
    examples = [("Abc, cab!", "x"), ("bca", "x"), ("cab  dé", "y"), ("ignored", None)]
    model = train_model(spark, examples, bits=20)
    texts = ["a", "CAB", "b 12 c", "?", "dé", "q a"]
    predictions = model.predict(pa.array(texts)).to_pylist()
    for text, prediction in zip(texts, predictions, strict=True):
        joint = {}
        for lang in "xy":
            lang_examples = [example for example, label in examples if label == lang]
            counts = Counter(
                ngram
                for example in lang_examples
                for ngram in reference_ngrams(example)
            )
            ngram_probs = (
                0.99 * counts[n] / counts.total() + 0.01 / 2**20
                for n in reference_ngrams(text)
            )
            joint[lang] = len(lang_examples) * math.prod(ngram_probs)
        best_lang = max(joint, key=joint.get)
        best_lang, score = (
            ("und", 0)
            if text == "?"
            else (best_lang, joint[best_lang] / sum(joint.values()))
        )
        assert prediction == {
            "lang_pred": best_lang,
            "score": pytest.approx(score, rel=1e-4),
        }


def test_rejects_model_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_MODEL_ENTRIES", 2 << 8)
    docs = spark.range(3).select(lit("text").alias("text"), col("id").alias("lang"))
    with pytest.raises(ValueError, match="too many"):
        language.train_language_model(docs, bits=8)
