"""Test FastBpeEncoder against the tokenizers library."""

import json
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from hailgrid.llm import queries
from hailgrid.llm.tokens import FastBpeEncoder, find_whole_tokens, tokenizer_path

TOKENIZER_FILES = [queries.TOKENIZER, "byte_bpe_50k.json"]


@cache
def both_encoders(name):
    return FastBpeEncoder(tokenizer_path(name)), Tokenizer.from_file(
        tokenizer_path(name)
    )


def reference_token_ids(text, name=queries.TOKENIZER):
    return both_encoders(name)[1].encode(text or "", add_special_tokens=False).ids


def assert_same_ids(texts, name):
    actual = both_encoders(name)[0].encode(pa.array(texts, pa.string())).to_pylist()
    assert actual == [reference_token_ids(text, name) for text in texts]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, database=None, max_examples=300)
@given(
    parts=st.lists(
        st.text(max_size=6) | st.sampled_from([" ", "'s", "The", "<|endoftext|>"])
    )
)
def test_encoding_matches_reference_tokenizer(name, parts):
    assert_same_ids(["".join(parts), *parts], name)


def test_fast_path_excludes_tokens_unreachable_by_merges(tmp_path):
    tokens = [*pre_tokenizers.ByteLevel.alphabet(), "bc", "ab", "abc"]
    vocabulary = {token: token_id for token_id, token in enumerate(tokens)}
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    assert set(vocabulary) - set(find_whole_tokens(tokenizer)) == {"abc"}
    tokenizer.save(f"{tmp_path}/tiny.json")
    (ids,) = (
        FastBpeEncoder(f"{tmp_path}/tiny.json").encode(pa.array(["abc,ab"])).to_pylist()
    )
    assert [tokens[token_id] for token_id in ids] == ["a", "bc", ",", "ab"]


def test_merges_skip_whole_tokens_and_duplicate_pre_tokens(monkeypatch):
    encoder = both_encoders(queries.TOKENIZER)[0]
    calls = []
    apply = encoder._merges.apply
    monkeypatch.setattr(
        encoder._merges, "apply", lambda batch: calls.append(batch) or apply(batch)
    )
    encoder.encode(pa.array(["The cat, the zzyzxq.", "Zzyzxq"]))
    assert calls == [pa.array(["zzyzxq"])]


def test_rejects_non_bpe_tokenizer(tmp_path):
    (tmp_path / "other.json").write_text(json.dumps({"model": {"type": "WordPiece"}}))
    with pytest.raises(ValueError, match="BPE"):
        FastBpeEncoder(f"{tmp_path}/other.json")
