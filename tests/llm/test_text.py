"""Test slicing, splitting and normalizing Arrow string arrays."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hireloom.llm.text import bounded_slices, fold, split_words, to_lists

TEXTS = st.lists(st.text(" \t\n\x0b\x0c\r\x1c\x85\xa0aÉ9.—😀", max_size=12), max_size=8)


@given(TEXTS)
@settings(deadline=None)
def test_splits_words_on_ascii_whitespace(texts):
    words = split_words(pa.array(["skipped", *texts])[1:])
    assert to_lists(*words).to_pylist() == [
        re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts
    ]


@given(TEXTS)
@settings(deadline=None)
def test_fold_lowercases_and_replaces_non_alphanumerics_with_spaces(texts):
    normalized = fold(pa.array(["skipped", *texts])[1:])
    assert normalized.to_pylist() == [
        re.sub(r"\W", " ", text.lower()) for text in texts
    ]


def test_slices_are_bounded_and_cover_all_texts():
    texts = pa.array(["x" * size for size in (3, 0, 4, 50, 0, 0, 9, 2, 2)])
    batches = [
        texts[batch_slice].to_pylist() for batch_slice in bounded_slices(texts, 10)
    ]
    assert sum(batches, []) == texts.to_pylist()
    assert all(len("".join(batch[1:])) < 10 for batch in batches)
