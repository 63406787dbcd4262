"""Counting and top-k selection with deterministic tie-breaking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def order_by_measure_desc(measure_col: str, key_col: str) -> list[Column]:
    """Return the standard report sort order: measure descending, then key ascending, nulls last in both."""
    return [F.desc_nulls_last(measure_col), F.asc_nulls_last(key_col)]


def count_elements(
    df: DataFrame, array_col: Column | str, output_col: str
) -> DataFrame:
    """Count the occurrences of each element of an array column; null elements form one group."""
    return df.select(F.explode(array_col).alias(output_col)).groupBy(output_col).count()


def top_k(df: DataFrame, order_cols: Sequence[Column], k: int) -> DataFrame:
    """Return the top ``k`` rows with their ``rank``. The limit is applied first, so the window sees only ``k`` rows."""
    rank = F.row_number().over(Window.orderBy(*order_cols))
    return df.orderBy(*order_cols).limit(k).select(rank.alias("rank"), "*")


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``rank``.

    Spark also applies the limit map-side, so a skewed group shuffles at most ``k`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn("rank", rank).filter(f"rank <= {k:d}")


def deduplicate_by_key(
    df: DataFrame, key_col: str, order_cols: Sequence[str]
) -> DataFrame:
    """Keep the earliest row per key. Partial aggregation reduces a hot key's duplicates before the shuffle."""
    value_cols = [name for name in df.columns if name != key_col]
    earliest = F.min_by(F.struct(*value_cols), F.struct(*order_cols))
    return (
        df.groupBy(key_col)
        .agg(earliest.alias("earliest"))
        .select(key_col, "earliest.*")
    )
