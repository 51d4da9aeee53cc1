"""BPE encoding and token counting, with a fast path for pre-tokens that encode as a single token.

A string in a BPE vocabulary does not necessarily encode as that token, since earlier merges may
split it differently. Every vocabulary entry is therefore encoded once before the job, and only
those that round-trip are added to a lookup table. Tasks look up each batch's distinct pre-tokens
and apply merges only to the misses. The output exactly matches the ``tokenizers`` library.
"""

import codecs
import json
import os
import re
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from tokenizers import Tokenizer

from hailgrid.llm.batches import BATCH_BYTES, map_slices, split_words
from hailgrid.llm.columns import sanitize_text

# Larger batches have a lower proportion of distinct words to encode.
ENCODING_BYTES = 2 * BATCH_BYTES

# Vectorized merging is quadratic in pre-token length, so longer ones are encoded individually.
_MAX_VECTORIZED_LENGTH = 48

# A tokenizer with these steps lowercases and drops whitespace, so words encode independently.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_find_pre_tokens_and_breaks = regex.compile(rf"\n|{_WORD_PATTERN}").findall

# Code points below the combining marks (U+0300) are already NFC and stable across Unicode versions.
_NON_LATIN_PATTERN = r"[^\x21-\x7e\xa1-\x{2ff}]"

# Byte-level vocabularies map unprintable bytes to consecutive characters starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_ALPHABET = [
    chr(0x100 + _UNPRINTABLE.index(b) if b in _UNPRINTABLE else b) for b in range(256)
]
_LINE_TRANSLATION_TABLE = "".join(
    chr(b) if b in b" \n" else _ALPHABET[b] for b in range(256)
)

# Space is not in the byte-level alphabet, so it distinguishes added tokens from pre-tokens.
_ADDED_TOKEN_MARKER = " "


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def find_whole_tokens(tokenizer: Tokenizer) -> dict[str, int]:
    """Return a pre-token to id mapping for vocabulary entries that encode as their own token."""
    model = tokenizer.model
    whole_tokens = {}
    for token, token_id in tokenizer.get_vocab(with_added_tokens=False).items():
        pre_token = token.removesuffix(model.end_of_word_suffix or "")
        if [subword.id for subword in model.tokenize(pre_token)] == [token_id]:
            whole_tokens[pre_token] = token_id
    return whole_tokens


def _rows_as_lists(ids: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(ids) + 1) * ids.shape[1]
    return pa.ListArray.from_arrays(offsets, ids.astype(np.uint32).ravel())


def _merge_by_position(parts: list[tuple[np.ndarray, pa.Array]]) -> pa.Array:
    """Merge ``(positions, values)`` pairs into a single array ordered by position."""
    positions, values = zip(*parts, strict=True)
    return pa.concat_arrays(values).take(np.argsort(np.concatenate(positions)))


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray | pa.Array) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


class _BpeMerges:
    """The merge rules of a BPE model, vectorized over a batch of pre-tokens."""

    def __init__(self, model: dict):
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        rules = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        ]
        self._pairs = pd.Index(
            [vocabulary[a] << 32 | vocabulary[b] for a, b in rules], np.int64
        )
        self._results = np.array([vocabulary[a + b] for a, b in rules], np.int64)
        self._inner, self._final = np.zeros((2, 0x100 + len(_UNPRINTABLE)), np.int64)
        for char in _ALPHABET:
            self._inner[ord(char)] = vocabulary[char]
            self._final[ord(char)] = vocabulary[char + suffix]

    def apply(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Apply the merge rules and return the token ids of each pre-token.

        Pre-tokens with the same symbol count form a matrix. Each row merges its lowest-ranked pair
        (leftmost on ties) and moves to the next narrower matrix, until no rule applies.
        """
        text = "".join(pre_tokens.to_numpy(zero_copy_only=False))
        chars = np.frombuffer(text.encode("utf-16-le"), "<u2")
        lengths = pc.utf8_length(pre_tokens).to_numpy()
        ends = np.cumsum(lengths)
        max_length = lengths.max(initial=1)
        symbols = self._inner[chars]
        symbols[ends - 1] = self._final[chars[ends - 1]]

        finished = []
        positions = np.empty(0, int)
        rows = np.empty((0, max_length), np.int64)
        for length in range(max_length, 0, -1):
            new_idx = np.flatnonzero(lengths == length)
            positions = np.concatenate([positions, new_idx])
            rows = np.concatenate(
                [rows, symbols[ends[new_idx, None] + np.arange(-length, 0)]]
            )
            if length == 1:
                break
            # Pairs with no merge rule get rank -1, which is the maximum when viewed as unsigned.
            ranks = self._pairs.get_indexer((rows[:, :-1] << 32 | rows[:, 1:]).ravel())
            ranks = ranks.reshape(-1, length - 1)
            row_idx = np.arange(len(rows))
            best_idx = ranks.view(np.uint64).argmin(axis=1)
            best_rank = ranks[row_idx, best_idx]
            can_merge = best_rank >= 0
            finished.append((positions[~can_merge], _rows_as_lists(rows[~can_merge])))
            rows[can_merge, best_idx[can_merge]] = self._results[best_rank[can_merge]]
            keep_mask = np.repeat(can_merge[:, None], length, axis=1)
            keep_mask[row_idx, best_idx + 1] = False
            positions = positions[can_merge]
            rows = rows[keep_mask].reshape(-1, length - 1)
        return _merge_by_position([*finished, (positions, _rows_as_lists(rows))])


class FastBpeEncoder:
    """A broadcastable byte-level BPE encoder with a precomputed whole-token lookup table.

    Does not add special tokens, truncate or pad. A special token that appears literally in the
    text is encoded as that token.
    """

    def __init__(self, path: str):
        spec_json = Path(path).read_text(encoding="utf-8")
        spec = json.loads(spec_json)
        model = spec["model"]
        pre_tokenizer = spec.get("pre_tokenizer") or {}
        steps = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
        unsupported = model.get("dropout") or model.get("continuing_subword_prefix")
        if (
            model["type"] != "BPE"
            or steps[-1].get("type") != "ByteLevel"
            or unsupported
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        options = ("single_word", "lstrip", "rstrip", "normalized")
        if any(token[option] for token in spec["added_tokens"] for option in options):
            raise ValueError(f"{path} has added tokens that are not matched literally")

        self._tokenizer = Tokenizer.from_str(spec_json)
        self._merges = _BpeMerges(model)
        added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self._added_patterns = list(
            map(re.escape, sorted(added_tokens, key=len, reverse=True))
        )
        lookup = find_whole_tokens(self._tokenizer)
        lookup |= {
            _ADDED_TOKEN_MARKER + text: token_id
            for text, token_id in added_tokens.items()
        }
        self._whole = pa.array(list(lookup))
        self._whole_ids = np.array(list(lookup.values()))
        normalizers = (spec["normalizer"] or {}).get("normalizers")
        self._by_word = (
            normalizers == _WORD_NORMALIZERS and steps == _WORD_PRE_TOKENIZERS
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text in full as a list of unsigned 32-bit token ids."""
        parts, offsets = (
            split_words(texts) if self._by_word else (texts, np.arange(len(texts) + 1))
        )
        parts = parts.dictionary_encode()
        pre_tokenize = self._split_words if self._by_word else self._split_with_library
        pre_token_lists = pre_tokenize(parts.dictionary)
        pre_tokens = pre_token_lists.values.dictionary_encode()
        ids = self._encode_pre_tokens(pre_tokens.dictionary).take(pre_tokens.indices)
        return _concat_lists(
            _concat_lists(ids, pre_token_lists.offsets).take(parts.indices), offsets
        )

    def _split_with_library(self, texts: pa.Array) -> pa.ListArray:
        """Split arbitrary texts into pre-tokens and added tokens using ``tokenizers``."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_token_pattern = re.compile(
            f"({'|'.join(self._added_patterns) or '(?!)'})"
        )

        def pre_tokenize(text: str) -> list[str]:
            tokens = []
            for i, part in enumerate(added_token_pattern.split(text)):
                if i % 2:
                    tokens.append(_ADDED_TOKEN_MARKER + part)
                elif part:
                    normalized = (
                        part if normalizer is None else normalizer.normalize_str(part)
                    )
                    tokens += (
                        pre_token
                        for pre_token, _ in pre_tokenizer.pre_tokenize_str(normalized)
                    )
            return tokens

        return pa.array(
            list(map(pre_tokenize, texts.to_pylist())), pa.list_(pa.string())
        )

    def _split_words(self, words: pa.Array) -> pa.ListArray:
        """Pre-tokenize words, batching all plain Latin words into one newline-delimited string."""
        needs_fallback = pc.match_substring_regex(
            words, "|".join([_NON_LATIN_PATTERN, *self._added_patterns])
        )
        needs_fallback = needs_fallback.to_numpy(zero_copy_only=False)
        latin_idx = np.flatnonzero(~needs_fallback)
        fallback_idx = np.flatnonzero(needs_fallback)
        text = "\n".join(words.take(latin_idx).to_numpy(zero_copy_only=False)).lower()
        delimited = " ".join(_find_pre_tokens_and_breaks(text)).encode()
        translated, _ = codecs.charmap_decode(
            delimited, "strict", _LINE_TRANSLATION_TABLE
        )
        pre_tokens, offsets = split_words(
            pc.split_pattern([translated], "\n").values[: len(latin_idx)]
        )
        latin_tokens = pa.ListArray.from_arrays(offsets, pre_tokens)
        fallback_tokens = self._split_with_library(words.take(fallback_idx))
        return _merge_by_position(
            [(latin_idx, latin_tokens), (fallback_idx, fallback_tokens)]
        )

    def _encode_pre_tokens(self, pre_tokens: pa.Array) -> pa.ListArray:
        lookup_idx = pc.index_in(pre_tokens, self._whole).fill_null(-1).to_numpy()
        is_long = pc.utf8_length(pre_tokens).to_numpy() > _MAX_VECTORIZED_LENGTH
        hit_idx = np.flatnonzero(lookup_idx >= 0)
        miss_idx = np.flatnonzero(lookup_idx < 0)
        short_idx = miss_idx[~is_long[miss_idx]]
        long_idx = miss_idx[is_long[miss_idx]]
        long_tokens = map(
            self._tokenizer.model.tokenize, pre_tokens.take(long_idx).to_pylist()
        )
        long_token_ids = [[token.id for token in tokens] for tokens in long_tokens]
        return _merge_by_position(
            [
                (hit_idx, _rows_as_lists(self._whole_ids[lookup_idx[hit_idx], None])),
                (short_idx, self._merges.apply(pre_tokens.take(short_idx))),
                (long_idx, pa.array(long_token_ids, pa.list_(pa.uint32()))),
            ]
        )


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens`` for every row, in a single pass without a shuffle.

    Null or empty text has zero bytes and tokens, and long text is never truncated. Duplicate rows
    and null ids are preserved, other columns are ignored, and empty input yields empty output.
    The tokenizer file is read only on the driver.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(FastBpeEncoder(tokenizer_file))

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        return encoder.value.encode(texts).value_lengths().cast(pa.int64())

    return docs.select(
        "doc_id",
        octet_length(sanitize_text()).cast("long").alias("n_bytes"),
        map_slices(count_batch_tokens, "long", max_bytes=ENCODING_BYTES).alias(
            "n_tokens"
        ),
    )
