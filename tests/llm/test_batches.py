"""Tests for slicing and splitting Arrow batches."""

import numpy as np
import pyarrow as pa

from hailgrid.llm.batches import expand_ranges, iter_slices, split_words, segment_sums


def test_iter_slices_keeps_texts_intact_and_isolates_oversized_text():
    texts = pa.array(["ab", "", "cd", "x" * 50, "e", "f"])
    slices = [text_slice.to_pylist() for text_slice in iter_slices(texts, 7)]
    assert slices == [["ab", "", "cd"], ["x" * 50], ["e", "f"]]


def test_split_words_handles_blank_texts_in_sliced_array():
    words, offsets = split_words(
        pa.array(["skipped", "", " a\tb\x0b", "  ", "c\xa0d", ""])[1:]
    )
    assert (words.to_pylist(), offsets.tolist()) == (
        ["a", "b", "c\xa0d"],
        [0, 0, 2, 2, 3, 3],
    )


def test_empty_ranges_sum_to_zero_and_expand_to_no_values():
    sums = segment_sums(np.array([1, 2, 4]), np.array([0, 0, 2, 2, 3, 3]))
    assert sums.tolist() == [0, 3, 0, 4, 0]
    range_indices, values = expand_ranges(np.array([5, 9, 2]), np.array([7, 9, 3]))
    assert (range_indices.tolist(), values.tolist()) == ([0, 0, 2], [5, 6, 2])
