"""Join helpers for skewed keys and inputs of very different sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.runtime import broadcast_if_small


def get_unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def skew_aware_join(
    df: DataFrame, per_key_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to per-key results in a way that lets Spark split skewed partitions.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle and no
    downstream operator relies on the join's partitioning. A side just grouped by the same keys is not reshuffled.
    Adding a hash of the keys to the join keys meets both conditions, and makes the sort compare numbers first.
    """
    hash_col = get_unique_column_name(df, "_key_hash")
    left, right = (
        side.withColumn(hash_col, F.xxhash64(*join_keys)) for side in (df, per_key_df)
    )
    return left.join(right, [hash_col, *join_keys], how).drop(hash_col)


def find_existing_keys(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the values of ``key`` in ``batch`` that already exist in ``stored``.

    An anti-join cannot broadcast its left side, so checking a small batch against a large table would
    shuffle that table. This uses a semi-join instead, broadcasting the batch's keys if they are small enough.
    """
    return stored.select(key).join(
        broadcast_if_small(batch.select(key).distinct()), key, "left_semi"
    )
