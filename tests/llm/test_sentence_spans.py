"""Tests for sentence span deduplication against a reference that compares spans without hashing."""

import random
import re
from itertools import accumulate, count

import pytest

from hailgrid.llm import queries
from hailgrid.llm.sentence_spans import (
    SpanRule,
    cut_spans,
    remove_duplicate_spans,
    spans_of,
    split_sentences,
)

RULE = SpanRule()


def reference_runs(sentences):
    offsets = sorted({0, *accumulate(len(sentence.split()) for sentence in sentences)})
    for i, start in enumerate(offsets):
        for n_sentences, end in enumerate(offsets[i:]):
            required_words = (
                RULE.min_words if n_sentences >= RULE.sentences else RULE.enough_words
            )
            if end - start >= required_words:
                yield start, end
                break


def reference_spans(sentences, words):
    sentence_spans = dict(reference_runs(sentences))
    yield from sentence_spans.items()
    for passage_start in range(len(words) - RULE.passage_words + 1):
        passage = range(passage_start, passage_start + RULE.passage_words)
        if not any(sentence_spans.get(start, -1) in passage for start in passage[1:]):
            start = min(
                passage[: len(passage) - RULE.enough_words + 1], key=words.__getitem__
            )
            yield start, start + RULE.enough_words


def reference_span_removal(texts):
    seen = set()
    for doc_id, text in sorted(texts.items()):
        sentences, removed, word_positions = split_sentences(text or ""), set(), count()
        words = tuple(
            word for sentence in sentences for word in sentence.lower().split()
        )
        for start, end in sorted(set(reference_spans(sentences, words))):
            removed |= set(range(start, end)) if words[start:end] in seen else set()
            seen.add(words[start:end])
        parts = []
        for sentence in sentences:
            raw_words = re.findall(r"\s*\S+\s*", sentence)
            remaining = "".join(
                word for word in raw_words if next(word_positions) not in removed
            )
            parts.append(remaining if raw_words else sentence)
        deduped_text = "".join(parts)
        n_removed = sum(a != b for a, b in zip(parts, sentences, strict=True))
        yield doc_id, deduped_text, len(sentences), n_removed, len(text or "") - len(
            deduped_text
        )


def make_unique_words(rng, n_words, sentence_end_prob):
    separators = rng.choices(
        [" ", ". ", "\n"],
        [2 - 2 * sentence_end_prob, *[sentence_end_prob] * 2],
        k=n_words,
    )
    return "".join(f"{rng.getrandbits(48):x}{separator}" for separator in separators)


def test_sentences_end_at_punctuation_and_line_breaks():
    sentences = ["Pi is 3.14. ", '"Really?" ', "a heading\n\n ", "好。", "The end"]
    assert split_sentences("".join(sentences)) == sentences


def test_repetitive_text_emits_each_span_hash_once():
    text = "\n" + "spam " * 50_000
    minimizer_span, sentence_span, (duplicate_hash, _, *duplicate_range) = spans_of(
        text, RULE
    )
    assert (minimizer_span[2:], sentence_span[2:], duplicate_hash) == (
        (0, RULE.enough_words),
        (0, 50_000),
        None,
    )
    deduped_text, n_sentences, n_removed, _ = cut_spans(text, [duplicate_range])
    assert (
        deduped_text.startswith("\nspam ")
        and len(deduped_text.split()) < RULE.passage_words
    )
    assert (n_sentences, n_removed) == (2, 1)


def test_rejects_passage_shorter_than_minimizer_span():
    with pytest.raises(ValueError, match="passage_words"):
        SpanRule(passage_words=20)
