"""Test byte-pair encoding against a reference implementation and the tokenizers library."""

import hashlib
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hireloom.llm import queries
from hireloom.llm.bpe import BytePairCodec
from hireloom.llm.merges import MergeTable
from tests.llm.support import documents, prose
from tests.support import assert_rows_equal, rows, read_records

SYMBOLS = st.integers(0, 5)
PAIRS = st.tuples(SYMBOLS, SYMBOLS)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\xa0\u2028",
    "It's 12,5% DON'T we'll ''s",
    "a<|endoftext|>b <|startoftext|><|ENDOFTEXT|> <|endoftext|",
    "ΟΔΟΣ İstanbul e\u0301 \u0301x ﬁ Å 한글 日本語 👩\u200d🚀 \x00\x1c\x85",
    "a" * 30_000,
    prose(8000, 1).replace(" ", "").replace(".", ""),
    prose(40_000, 2),
]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )

    def round_trip(text):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        return ids, tokenizer.decode(ids, skip_special_tokens=False)

    return round_trip


def reference_apply_merges(symbols, merges):
    ranks, merged_ids, symbols = (
        {pair: rank for rank, pair in enumerate(merges)},
        list(merges.values()),
        list(symbols),
    )
    while candidates := [
        (ranks[pair], pos)
        for pos, pair in enumerate(zip(symbols, symbols[1:]))
        if pair in ranks
    ]:
        rank, pos = min(candidates)
        symbols[pos : pos + 2] = [merged_ids[rank]]
    return symbols


@pytest.mark.parametrize("copies", [1, 30], ids=["one by one", "in arrays"])
@given(
    st.lists(st.lists(SYMBOLS, max_size=40), max_size=5),
    st.dictionaries(PAIRS, SYMBOLS, min_size=8),
)
@settings(max_examples=300, deadline=None)
def test_merges_leftmost_lowest_rank_pair_first(copies, pieces, merges):
    table, pieces = (
        MergeTable(
            np.array([(*pair, merged_id) for pair, merged_id in merges.items()])
        ),
        pieces * copies,
    )
    actual = table.merge_pieces(
        np.array(sum(pieces, []), int), np.array(list(map(len, pieces)), int)
    )
    assert actual[actual >= 0].tolist() == sum(
        (reference_apply_merges(piece, merges) for piece in pieces), []
    )


def test_codec_matches_tokenizers_library_on_edge_cases(spark, library):
    rng = random.Random(0)
    code_points = [
        *range(0x3000),
        *range(0x1F300, 0x1F400),
        *[32] * 1500,
        *b"abcst'.1" * 400,
    ]
    texts = EDGE_CASE_TEXTS * 2 + [
        "".join(map(chr, rng.choices(code_points, k=80))) for _ in range(300)
    ]
    codec = queries.load_standard_codec(spark)
    encoded_df = documents(spark, texts, ids=1, coded=2).withColumn(
        "ids", codec.encode("text")
    )
    expected = [(doc_id, *library(text)) for doc_id, text in enumerate(texts)]
    assert sorted(rows(encoded_df, "doc_id", "ids", codec.decode("ids"))) == expected
    assert rows(documents(spark, []), codec.round_trip("text")) == []


def test_decode_skips_null_and_unknown_ids(spark):
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([None, 49407, -1, 10**6, 49406],)], "ids array<int>"
    )
    assert rows(ids_df, queries.load_standard_codec(spark).decode("ids")) == [
        ("",),
        ("",),
        ("<|endoftext|> <|startoftext|>",),
    ]


def test_rejects_whitespace_preserving_vocabulary(spark):
    with pytest.raises(ValueError, match="word ends"):
        BytePairCodec(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        )


def test_token_digests_match_tokenizers_library(spark, data_dir, library):
    def compute_digests(text):
        ids, decoded = library(text)
        return len(ids), *(
            hashlib.sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, ids)), decoded)
        )

    expected = [
        (doc["doc_id"], *compute_digests(doc["text"]))
        for doc in read_records(data_dir, "documents")
    ]
    assert_rows_equal(rows(queries.token_digests(spark, data_dir)), expected)
