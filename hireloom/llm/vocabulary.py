"""Exact corpus token counts, and the mapping from tokens to the fixed symbol set that the network predicts.

The most frequent tokens get dedicated symbols. Every other token, including unseen ones, is hashed to a bucket by
its prefix, and gets a share of that bucket's probability proportional to its count plus one (add-one smoothing).
"""

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.llm.gru import END, SYMBOLS
from hireloom.llm.text import bounded_slices, counts_to_offsets, split_words, to_lists
from hireloom.runtime import materialize

# Words are never empty, so the empty string is safe to use as the end-of-document token.
_END_TOKEN = ""
_NUM_BUCKETS = SYMBOLS // 4
_NUM_DEDICATED_SYMBOLS = SYMBOLS - _NUM_BUCKETS
_BUCKET_PREFIX_LENGTH = 3
# Only tokens up to this size are broadcast, so the row limit also bounds the broadcast size in bytes.
_MAX_COMMON_TOKEN_BYTES = 48
ENCODED_SCHEMA = "symbols binary, n_tokens long, n_known long, log_counts double, log_masses double, rare array<string>"


class Vocabulary(NamedTuple):
    """Corpus token counts, split into a bounded in-memory table of common tokens and a DataFrame of rare ones.

    ``common`` has (token, count, symbol) with the end token first, and ``rare`` has (token, count). ``masses``
    holds the sum of (count + 1) over each symbol's tokens; each bucket also includes one unseen token.
    """

    common: pa.RecordBatch
    rare: DataFrame
    masses: np.ndarray
    tokens: int
    distinct: int


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["text"]
        chunk_counts = [
            pc.value_counts(split_words(pc.ascii_lower(texts[chunk])).values)
            for chunk in bounded_slices(texts)
        ]
        grouped_counts = pa.Table.from_struct_array(
            pa.chunked_array(chunk_counts)
        ).group_by("values", use_threads=False)
        yield from grouped_counts.aggregate([("counts", "sum")]).rename_columns(
            ["token", "count"]
        ).to_batches()
        yield pa.record_batch({"token": [_END_TOKEN], "count": [len(texts)]})


def _assign_buckets(tokens: pa.StringArray) -> np.ndarray:
    prefixes = (
        pc.utf8_slice_codeunits(tokens, 0, _BUCKET_PREFIX_LENGTH)
        .cast(pa.binary())
        .dictionary_encode()
    )
    hashes = np.fromiter(map(zlib.crc32, prefixes.dictionary.to_pylist()), np.int64)
    return _NUM_DEDICATED_SYMBOLS + hashes[prefixes.indices.to_numpy()] % _NUM_BUCKETS


def build_vocabulary(texts_df: DataFrame, max_common_tokens: int) -> Vocabulary:
    """Count every token in the ``text`` column, collecting at most ``max_common_tokens`` words to the driver."""
    partial_counts_df = texts_df.select("text").mapInArrow(
        _count_tokens, "token string, count long"
    )
    counts_df = materialize(
        partial_counts_df.groupBy("token").agg(F.sum("count").alias("count"))
    )
    token, count = F.col("token"), F.col("count")

    is_short = F.octet_length(token).between(1, _MAX_COMMON_TOKEN_BYTES)
    histogram = (
        counts_df.filter(is_short).groupBy(count).agg(F.count("*").alias("tokens"))
    )
    histogram = histogram.orderBy(count.desc()).limit(max_common_tokens).toArrow()
    eligible_counts = histogram["count"].to_numpy()[
        np.cumsum(histogram["tokens"].to_numpy()) <= max_common_tokens
    ]
    is_common = (token == _END_TOKEN) | (
        is_short & (count >= int(eligible_counts[-1]))
        if len(eligible_counts)
        else F.lit(False)
    )
    common = (
        counts_df.filter(is_common)
        .toArrow()
        .sort_by([("count", "descending"), ("token", "ascending")])
    )
    end_token_count = pc.sum(
        common.filter(pc.field("token") == _END_TOKEN)["count"], min_count=0
    ).as_py()
    words = common.filter(pc.field("token") != _END_TOKEN)
    tokens = pa.concat_arrays([pa.array([_END_TOKEN]), *words["token"].chunks])
    frequencies = np.append(end_token_count, words["count"].to_numpy())

    bucket = (
        _NUM_DEDICATED_SYMBOLS
        + F.crc32(F.substring(token, 1, _BUCKET_PREFIX_LENGTH)) % _NUM_BUCKETS
    )
    bucket_totals = counts_df.groupBy(bucket).agg(F.sum(count), F.count("*")).toArrow()
    buckets, token_counts, distinct_counts = (
        column.to_numpy() for column in bucket_totals.columns
    )
    symbols = _assign_buckets(tokens)
    dedicated_ids = np.arange(min(len(tokens), _NUM_DEDICATED_SYMBOLS))
    masses = (np.arange(SYMBOLS) >= _NUM_DEDICATED_SYMBOLS).astype(np.int64)
    masses[buckets] += token_counts + distinct_counts
    np.subtract.at(
        masses,
        symbols[dedicated_ids],
        frequencies[dedicated_ids] + (frequencies[dedicated_ids] > 0),
    )
    symbols[dedicated_ids], masses[dedicated_ids] = (
        dedicated_ids,
        frequencies[dedicated_ids] + 1,
    )
    common = pa.record_batch(
        {"token": tokens, "count": frequencies, "symbol": symbols.astype(np.int16)}
    )
    return Vocabulary(
        common,
        counts_df.filter(~is_common),
        masses,
        int(token_counts.sum()),
        int(distinct_counts.sum()),
    )


def encode(
    texts: pa.StringArray, common: pa.RecordBatch, masses: np.ndarray
) -> pa.RecordBatch:
    """Encode texts as a record batch with schema ``ENCODED_SCHEMA``.

    ``n_known`` and ``log_counts``, the sum of log10(count + 1), cover only common tokens; ``rare`` lists the others.
    ``log_masses`` is the sum of log10(symbol mass) over all tokens.
    """
    words = split_words(pc.ascii_lower(texts))
    vocab_indices = pc.index_in(words.values, common["token"]).fill_null(-1).to_numpy()
    is_rare = vocab_indices < 0
    text_indices = words.owners()
    counts = np.append(common["count"], 0)
    rare_tokens = words.values.filter(is_rare)
    rare_counts = np.bincount(text_indices[is_rare], minlength=len(texts))
    symbols = common["symbol"].to_numpy()[vocab_indices]
    symbols[is_rare] = _assign_buckets(rare_tokens)
    stream = np.insert(symbols, counts_to_offsets(words.counts)[1:], END)
    offsets = counts_to_offsets(stream.itemsize * (words.counts + 1)).astype(np.int32)

    def sum_per_text(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values[indices], len(texts)) + values[END]

    columns = {
        "symbols": pa.Array.from_buffers(
            pa.binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(stream)]
        ),
        "n_tokens": words.counts + 1,
        "n_known": words.counts - rare_counts + int(counts[END] > 0),
        "log_counts": sum_per_text(np.log10(counts + 1), vocab_indices),
        "log_masses": sum_per_text(np.log10(np.maximum(masses, 1)), symbols),
        "rare": to_lists(rare_tokens, rare_counts),
    }
    return pa.record_batch(columns)
