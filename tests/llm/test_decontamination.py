"""Test the spaced-seed recall guarantee and compare benchmark overlaps with a brute-force search."""

import random
import re
from itertools import combinations

import pytest

from hireloom.llm import decontamination, queries
from hireloom.llm.decontamination import (
    MAX_SUBSTITUTIONS,
    SEED_MASKS,
    WINDOW_WORDS,
    find_benchmark_overlaps,
    flag_contamination,
)
from tests.llm.support import collect_by_doc_id, documents, prose
from tests.support import assert_rows_equal, rows, read_records


def benchmark(spark, texts):
    return documents(spark, texts, seed=1, words=2).withColumnRenamed(
        "doc_id", "item_id"
    )


def tokenize_words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def brute_force_overlap(text, item):
    words, item = tokenize_words(text), tokenize_words(item)
    for offset in range(-len(item), len(words)) if len(item) >= 8 else ():
        matches = [
            pos
            for pos, word in enumerate(item)
            if 0 <= pos + offset < len(words) and words[pos + offset] == word
        ]
        windows = [
            [pos for pos in matches if start <= pos < start + 13] for start in matches
        ]
        if covered := [
            pos
            for window in windows
            if len(window) >= min(10, len(item))
            for pos in window
        ]:
            first, last = min(covered), max(covered)
            yield first + offset, first, last - first + 1, sum(
                first <= pos <= last for pos in matches
            )


def test_seed_masks_tolerate_max_substitutions():
    placements = [
        {start + pos for pos, bit in enumerate(mask) if bit == "1"}
        for mask in SEED_MASKS
        for start in range(WINDOW_WORDS - len(mask) + 1)
    ]
    for substituted_positions in combinations(range(WINDOW_WORDS), MAX_SUBSTITUTIONS):
        assert any(
            placement.isdisjoint(substituted_positions) for placement in placements
        )


@pytest.mark.parametrize("filter_is_full", [False, True])
def test_overlaps_match_brute_force(spark, request, monkeypatch, filter_is_full):
    if filter_is_full:
        request.getfixturevalue("nothing_is_small")
        monkeypatch.setattr(decontamination, "_SLOT_BITS", [1])
    rng = random.Random(0)
    items = [prose(size, size) for size in (5, 7, 8, 9, 11, 13, 20, 40)] + ["la " * 12]
    texts = []
    for i in range(150):
        passage = [
            rng.choices([word, "other"], [5, 1])[0]
            for word in rng.choice(items).split()[i % 3 :]
        ]
        texts.append(" ".join([prose(i % 4, -i), *passage, prose(i % 5, 1000 + i)]))
    expected = [
        (doc_id, item_id, *overlap)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for overlap in brute_force_overlap(text, item)
    ]
    assert len(expected) > 40
    assert_rows_equal(
        rows(find_benchmark_overlaps(documents(spark, texts), benchmark(spark, items))),
        expected,
    )


def test_handles_edge_case_rows(spark):
    item = prose(15, 1)
    halves = [" ".join(item.split()[:8]), " ".join(item.split()[8:])]
    texts = [
        None,
        "",
        item.upper().replace(" ", " —\n"),
        f"{prose(50_000, 2)} {item}",
        *halves,
        (None, item),
        (1, ""),
    ]
    docs_df = documents(spark, texts, item_id=1, row=2, leak=3, equal_words=4)
    flagged_df = flag_contamination(
        docs_df, benchmark(spark, [item, None, "", (0, item), item])
    )
    clean = (False, [], 0)
    contaminated = (True, [0, 4], 15)
    expected = [(doc_id, *clean) for doc_id in (0, 1, 1, 4, 5)] + [
        (doc_id, *contaminated) for doc_id in (2, 3, None)
    ]
    assert_rows_equal(rows(flagged_df), expected)
    assert rows(find_benchmark_overlaps(docs_df, benchmark(spark, []))) == []


def test_finds_every_occurrence_of_repeated_item_in_long_document(spark):
    item = prose(20, 1)
    overlaps_df = find_benchmark_overlaps(
        documents(spark, [f"{item} " * 5000]), benchmark(spark, [item])
    )
    assert sorted(rows(overlaps_df, "doc_start", "equal_words")) == [
        (20 * i, 20) for i in range(5000)
    ]


def test_query_flags_exact_matches_without_false_positives(spark, data_dir):
    items = [
        item["text"] for item in read_records(data_dir, "benchmark") if item["text"]
    ]
    normalized_items = [" ".join(tokenize_words(item)) for item in items]
    flags = collect_by_doc_id(
        queries.benchmark_contamination(spark, data_dir), "contaminated"
    )
    for doc in read_records(data_dir, "documents"):
        text = " ".join(tokenize_words(doc["text"]))
        if any(phrase in text for phrase in normalized_items):
            assert flags[doc["doc_id"]]
        elif flags[doc["doc_id"]]:
            assert any(list(brute_force_overlap(text, item)) for item in items)
    assert any(flags.values())
