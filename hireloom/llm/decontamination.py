"""Detect benchmark contamination in training documents using spaced seeds, which tolerate word substitutions.

A seed is the hash of the words at a mask's 1 positions. Documents and benchmark items are joined on their seeds,
and each hit gives a candidate alignment that is verified word by word. A Bloom filter of the benchmark's seeds
drops nearly all documents during the scan, so only candidate documents are shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.functions.evaluation import once
from hireloom.llm.text import (
    bounded_slices,
    fold,
    counts_to_offsets,
    split_words,
    to_lists,
    sanitize_text,
)
from hireloom.operators.joins import skew_aware_join
from hireloom.runtime import materialize, materialize_with_metrics

WINDOW_WORDS = 13
MAX_SUBSTITUTIONS = 3
# For any three substitutions in 13 words, at least one mask fits with all its 1 positions on unchanged words.
SEED_MASKS = ("1110111", "11011011", "1110000111", "1110001011", "11010000111")
# Shorter items are indistinguishable from common phrases.
MIN_ITEM_WORDS = 8

_MIXER = np.uint64(0x9E3779B97F4A7C15)
# Bounds on log2 of the Bloom filter's slot count. It targets eight 64-bit slots per seed, up to 32 MB in total.
_SLOT_BITS = range(12, 23)
_PROBE_SHIFTS = range(6, 42, 6)
_SEEDED = "id long, words array<long>, seeds array<struct<position: int, seed: long>>"


def _hash_words(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash of each word (a lowercased run of letters and digits), and the word count of each text."""
    words = split_words(fold(texts))
    codes, dictionary = words.coded()
    distinct_words = dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return (
        np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )[codes],
        words.counts,
    )


def _spaced_seeds(word_hashes: np.ndarray, mask: str) -> np.ndarray:
    """Compute the seed for ``mask`` at every position where the mask fits."""
    seeds = np.full(max(len(word_hashes) - len(mask) + 1, 0), int(mask, 2), np.uint64)
    for offset, bit in enumerate(mask):
        if bit == "1":
            seeds ^= word_hashes[offset : offset + len(seeds)]
            seeds *= _MIXER
    return seeds


def _probe_bloom_filter(seeds: np.ndarray, slots: np.ndarray | None) -> np.ndarray:
    """Return the indices of the seeds that may be in the Bloom filter, or all indices if there is no filter."""
    if slots is None:
        return np.arange(len(seeds))
    slot_values = slots.take(
        (seeds >> np.uint64(65 - len(slots).bit_length())).view(np.int64)
    )
    indices = np.flatnonzero(slot_values != 0)
    for shift in _PROBE_SHIFTS:
        indices = indices[
            (slot_values[indices] >> (seeds[indices] >> shift & 63) & 1) != 0
        ]
    return indices


def _compute_batch_seeds(
    batch: pa.RecordBatch, slots: np.ndarray | None
) -> pa.RecordBatch:
    word_hashes, word_counts = _hash_words(batch["text"])
    offsets = counts_to_offsets(word_counts)
    hits_by_mask = []
    for mask in SEED_MASKS:
        seeds = _spaced_seeds(word_hashes, mask)
        seed_indices = _probe_bloom_filter(seeds, slots)
        row_indices = np.searchsorted(offsets, seed_indices, side="right") - 1
        hits = np.stack(
            [
                row_indices,
                seed_indices - offsets[row_indices],
                seeds[seed_indices].view(np.int64),
            ]
        )
        hits_by_mask.append(
            hits[:, seed_indices + len(mask) <= offsets[row_indices + 1]]
        )
    hits = np.hstack(hits_by_mask)
    row_indices, positions, seeds = hits[:, np.argsort(hits[0], kind="stable")]
    seed_counts = np.bincount(row_indices, minlength=len(word_counts))
    entries = pa.StructArray.from_arrays(
        [positions.astype(np.int32), seeds], ["position", "seed"]
    )
    columns = [
        batch["id"],
        to_lists(word_hashes.view(np.int64), word_counts),
        to_lists(entries, seed_counts),
    ]
    return pa.record_batch(columns, ["id", "words", "seeds"]).filter(seed_counts > 0)


def _compute_seeds(df: DataFrame, key: str, bloom_filter=None) -> DataFrame:
    """Compute word hashes and seeds, dropping texts with no seeds. Given a Bloom filter, keep only seeds that pass."""

    def compute_partition_seeds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in bounded_slices(batch["text"]):
                yield _compute_batch_seeds(
                    batch[chunk], bloom_filter.value if bloom_filter else None
                )

    texts = df.select(
        F.col(key).cast("long").alias("id"), sanitize_text("text").alias("text")
    )
    return texts.mapInArrow(compute_partition_seeds, _SEEDED).withColumn(
        "row", F.monotonically_increasing_id()
    )


def _build_bloom_filter(seeds: DataFrame, count: int) -> np.ndarray:
    """Build a size-capped Bloom filter. An oversized benchmark only sends more false positives to the exact join."""
    index_bits = int(np.clip((8 * count).bit_length(), _SLOT_BITS[0], _SLOT_BITS[-1]))
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned(seed, {shift}) & 63))"
        for shift in _PROBE_SHIFTS
    )
    occupied_slots = (
        seeds.groupBy(F.shiftrightunsigned("seed", 64 - index_bits))
        .agg(F.bit_or(F.expr(bitmask_sql)))
        .toArrow()
    )
    slots = np.zeros(1 << index_bits, np.uint64)
    slots[occupied_slots[0].to_numpy()] = occupied_slots[1].to_numpy().view(np.uint64)
    return slots


def _verify_alignments(alignments: DataFrame) -> DataFrame:
    """Keep alignments that have a window with enough matching words, and return the span of all such windows."""
    # Slice out the aligned words first to avoid copying the whole document for each alignment.
    passage = once(F.expr("slice(words, greatest(shift, 0) + 1, size(item_words))"))
    match_positions_sql = """filter(sequence(greatest(0, -shift), size(item_words) - 1),
                         i -> item_words[i] = get(passage, i + least(shift, 0)))"""
    windows_sql = f"""filter(transform(equal_at, (at, i) -> struct(at AS first, get(equal_at, i + needed - 1) AS last)),
                         window -> window.last - window.first < {WINDOW_WORDS})"""
    min_matches = F.least(F.size("item_words"), F.lit(WINDOW_WORDS - MAX_SUBSTITUTIONS))
    return (
        alignments.select(
            "doc_id", "item_id", "shift", "item_words", passage.alias("passage")
        )
        .select(
            "doc_id",
            "item_id",
            "shift",
            F.expr(match_positions_sql).alias("equal_at"),
            min_matches.alias("needed"),
        )
        .withColumn("windows", once(F.expr(windows_sql)))
        .filter(F.size("windows") > 0)
        .withColumns(
            {"first": F.array_min("windows.first"), "last": F.array_max("windows.last")}
        )
        .selectExpr(
            "doc_id",
            "item_id",
            "first + shift AS doc_start",
            "first AS item_start",
            "last - first + 1 AS span_words",
            "size(filter(equal_at, at -> at BETWEEN first AND last)) AS equal_words",
        )
    )


def find_benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return one row (doc_id, item_id, doc_start, item_start, span_words, equal_words) per overlapping passage.

    Texts are compared as lowercased runs of letters and digits, and positions are zero-based word indices. A passage
    overlaps if 10 words match in a window of 13 aligned words, or if it is an entire item of eight or nine words. The
    seed masks find every such passage. ``benchmark`` has the columns item_id and text, and may be of any size.

    Null and empty texts have no overlaps, and other columns are ignored. Duplicate rows produce duplicate overlaps,
    and a null id is reported as null.
    """
    items, metrics = materialize_with_metrics(
        _compute_seeds(benchmark, "item_id").filter(F.size("words") >= MIN_ITEM_WORDS),
        seeds=F.coalesce(F.sum(F.size("seeds")), F.lit(0)),
    )
    item_seeds = items.selectExpr(
        "row AS item_row", "inline(seeds) AS (item_position, seed)"
    )
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_seeds, metrics["seeds"])
    )
    candidate_docs = materialize(_compute_seeds(docs, "doc_id", bloom_filter))
    alignments = (
        candidate_docs.selectExpr("row", "inline(seeds)")
        .join(item_seeds, "seed")
        .selectExpr("row", "item_row", "position - item_position AS shift")
        .distinct()
    )
    item_words = items.selectExpr(
        "row AS item_row", "id AS item_id", "words AS item_words"
    )
    doc_words = candidate_docs.selectExpr("row", "id AS doc_id", "words")
    return _verify_alignments(
        skew_aware_join(
            skew_aware_join(alignments, item_words, ["item_row"]), doc_words, ["row"]
        )
    )


def flag_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return one row (doc_id, contaminated, item_ids, equal_words) per document, using ``find_benchmark_overlaps``.

    ``item_ids`` is sorted and ``equal_words`` is the maximum over the overlaps; a clean document has [] and 0.
    Rows with the same doc_id, including null, get the same result.
    """
    overlaps_by_doc = (
        find_benchmark_overlaps(docs, benchmark)
        .groupBy(F.col("doc_id").alias("leak"))
        .agg(
            F.array_sort(F.collect_set("item_id")).alias("item_ids"),
            F.max("equal_words").alias("equal_words"),
        )
    )
    return (
        docs.select("doc_id")
        .join(overlaps_by_doc, F.col("doc_id").eqNullSafe(F.col("leak")), "left")
        .select(
            "doc_id",
            F.col("equal_words").isNotNull().alias("contaminated"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.coalesce("equal_words", F.lit(0)).alias("equal_words"),
        )
    )
