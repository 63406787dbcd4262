"""Near-duplicate detection using SimHash fingerprints of word shingles."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.llm.components import find_connected_components
from hireloom.llm.pivots import find_spanning_edges
from hireloom.llm.text import map_texts
from hireloom.operators.joins import skew_aware_join, get_unique_column_name
from hireloom.runtime import broadcast_if_small, materialize

_HASH_SEED = 42


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)),
        np.uint64,
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Return a text's 64-bit SimHash as a long. A bit is set if more than half of the shingles' XXH64 hashes set it.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Duplicate shingles count once per occurrence. A
    text with fewer than ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.StringArray) -> pa.Array:
        packed = b"".join(
            _compute_fingerprint(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return map_texts(compute_fingerprints, text, "long")


def _row_key() -> Column:
    """Build a composite key that distinguishes rows with duplicate or null IDs. Keys sort by doc_id, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("content"),
    )


def _find_representatives(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Map each fingerprint in a multi-row group to the group's representative (its minimum key), as ``leader``."""
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min("key").alias("least"), F.count("*").alias("copies")
        )
    )
    components_df = find_connected_components(
        find_spanning_edges(distinct_df, max_distance)
    )
    connected_df = components_df.select(
        F.explode(F.array("node", "root")).alias("fingerprint"), "root"
    ).distinct()
    members_df = (
        distinct_df.join(connected_df, "fingerprint", "left")
        .filter((F.col("copies") > 1) | F.col("root").isNotNull())
        .select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    )
    representatives_df = members_df.groupBy("root").agg(F.min("least").alias("leader"))
    return skew_aware_join(members_df, representatives_df, ["root"]).select(
        "fingerprint", "leader"
    )


def _assign_groups(
    docs_df: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return one row (key, fingerprint, leader) per document. ``leader`` is null for singleton groups."""
    fingerprints_df = materialize(
        docs_df.select(
            _row_key().alias("key"), simhash("text", shingle_words).alias("fingerprint")
        )
    )
    return skew_aware_join(
        fingerprints_df,
        broadcast_if_small(_find_representatives(fingerprints_df, max_distance)),
        ["fingerprint"],
        "left",
    )


def find_near_duplicate_groups(
    docs_df: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Group near-duplicate documents, returning one row (doc_id, fingerprint, component_id) per document.

    Fingerprints match within Hamming distance ``max_distance``, and ``component_id`` is the smallest doc_id in the
    connected component. The search is exact, so no match is missed. Fingerprints are deduplicated first, so any number
    of exact copies enters the search as a single row.

    Null and blank texts have fingerprint 0 and are matched normally, as are rows with a null doc_id. If every doc_id
    in a group is null, so is its ``component_id``. Duplicate rows each get a result, and other columns are ignored.
    """
    groups_df = _assign_groups(docs_df, shingle_words, max_distance)
    return groups_df.select(
        "key.doc_id",
        "fingerprint",
        F.coalesce("leader", "key")["doc_id"].alias("component_id"),
    )


def drop_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest doc_id, with all its columns.

    Grouping uses only the text, so dissimilar texts that share an ID are all kept. A row with a null doc_id is kept
    only if its group has no non-null IDs. Texts are shuffled only when a retained row has exact duplicates or the
    keys of the dropped rows are too large to broadcast.
    """
    key_col = get_unique_column_name(docs_df, "key")
    duplicate_keys_df = broadcast_if_small(
        _assign_groups(docs_df, shingle_words, max_distance)
        .filter(F.col("leader").isNotNull())
        .groupBy(
            F.col("key").alias(key_col),
            (F.col("key") == F.col("leader")).alias("leads"),
        )
        .count()
        .filter(~F.col("leads") | (F.col("count") > 1))
        .drop("count")
    )
    keyed_df = docs_df.withColumn(key_col, _row_key())
    deduped_df = keyed_df.join(duplicate_keys_df, key_col, "left_anti")
    repeated_representatives_df = duplicate_keys_df.filter("leads")
    if not repeated_representatives_df.isEmpty():
        deduped_df = deduped_df.union(
            keyed_df.join(
                repeated_representatives_df, key_col, "left_semi"
            ).dropDuplicates([key_col])
        )
    return deduped_df.drop(key_col)
