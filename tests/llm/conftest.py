"""Data directory fixtures for the corpus tests."""

import pytest


@pytest.fixture(params=["small_dir", "odd_corpus"])
def corpus_dir(request) -> str:
    """Parametrize a test over the sample corpus and the edge-case corpus."""
    return request.getfixturevalue(request.param)
