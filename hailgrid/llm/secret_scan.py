"""Detect and redact credentials, including those inside nested encodings.

A worklist is seeded with the original text. Each layer is scanned and decoded until no new layers
appear; a layer with the same content and source span as an earlier one is skipped to avoid cycles.
Matches are mapped back through each enclosing layer to a span of the original text.
"""

import re
from collections import deque
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from hailgrid.llm.batches import map_texts
from hailgrid.llm.decoding import DecodedLayer, Span, decode_layers

# Maps each kind to (pattern, capture group containing the secret, minimum secret length).
_RULES = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        2,
        6,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}

# Content that exceeds the decoding budget can't be verified as safe, so it is reported too.
OPAQUE = "opaque"
KINDS = (*_RULES, OPAQUE)

# Decoding budget per text, across all layers: a base size plus a multiple of the text length.
MAX_DECODED_CHARS = 32 << 20
_MAX_EXPANSION_RATIO = 16

MASK = "[REDACTED]"

_FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, encodings: array<string>>>"
)


class Finding(NamedTuple):
    """A secret at code points ``[start, end)``, with its ``encodings`` listed outermost first."""

    kind: str
    start: int
    end: int
    encodings: tuple[str, ...]


def _find_matches(text: str) -> Iterator[tuple[str, Span]]:
    for kind, (pattern, group, min_length) in _RULES.items():
        for match in pattern.finditer(text):
            if len(match[group]) >= min_length:
                yield kind, match.span()


def _to_source_span(path: tuple[DecodedLayer, ...], span: Span) -> Span:
    for layer in reversed(path):
        span = layer.to_outer(*span)
    return span


def find_secrets(text: str, decoded_chars: int = MAX_DECODED_CHARS) -> list[Finding]:
    """Return findings sorted by start, kind and end, each with its shortest decoding path."""
    finding_paths: dict[tuple[str, Span], tuple[DecodedLayer, ...]] = {}
    seen = set()
    budget = decoded_chars + _MAX_EXPANSION_RATIO * len(text)
    worklist = deque([(text, ())])
    while worklist:
        content, path = worklist.popleft()
        for kind, span in _find_matches(content):
            finding_paths.setdefault((kind, _to_source_span(path, span)), path)
        for layer in decode_layers(content, budget):
            if not layer.text:
                continue
            child_path = (*path, layer)
            source_span = _to_source_span(child_path, (0, len(layer.text)))
            layer_key = source_span, xxhash.xxh3_128_intdigest(layer.text.encode())
            if layer_key in seen:
                continue
            seen.add(layer_key)
            if len(layer.text) > budget:
                finding_paths.setdefault((OPAQUE, source_span), child_path)
            else:
                budget -= len(layer.text)
                worklist.append((layer.text, child_path))
    findings = (
        Finding(kind, *span, tuple(layer.encoding for layer in path))
        for (kind, span), path in finding_paths.items()
    )
    return sorted(findings, key=lambda f: (f.start, KINDS.index(f.kind), f.end))


def mask_secrets(text: str, mask: str = MASK) -> str:
    """Replace each finding with ``mask``, using a single mask for overlapping findings."""
    parts, offset = [], 0
    for finding in find_secrets(text):
        if finding.start >= offset:
            parts += [text[offset : finding.start], mask]
        offset = max(offset, finding.end)
    return "".join(parts) + text[offset:]


def scan_secrets(docs: DataFrame, decoded_chars: int = MAX_DECODED_CHARS) -> DataFrame:
    """Return ``doc_id, findings`` for every row, in a single pass without a shuffle.

    ``findings`` is an array of ``kind, start, end, encodings``, empty for null or empty text. Spans
    of different kinds may overlap. If the decoded layers exceed the ``decoded_chars`` budget (e.g.
    a decompression bomb), the unscanned part is reported as an ``opaque`` finding. Duplicate rows
    and null ids are preserved, other columns are ignored, and empty input yields empty output.
    """
    scan = partial(find_secrets, decoded_chars=decoded_chars)
    return docs.select("doc_id", map_texts(scan, _FINDINGS_SCHEMA).alias("findings"))


def redact_secrets(docs: DataFrame, mask: str = MASK) -> DataFrame:
    """Replace findings in the ``text`` column with ``mask``, preserving nulls."""
    masked = map_texts(partial(mask_secrets, mask=mask), "string")
    return docs.withColumn("text", when(col("text").isNotNull(), masked))
