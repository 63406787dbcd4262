"""Row numbers, running totals and deterministic random values without single-partition windows."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireloom.runtime import CountedFrame, materialize


def add_row_numbers(
    df: DataFrame, order_cols: Sequence[str], output_col: str
) -> CountedFrame:
    """Add consecutive zero-based row numbers in the given order.

    Rows are sorted globally and numbered within each partition. Only one summary row per partition is
    collected to the driver to compute the offsets.
    """
    sorted_df = materialize(
        df.orderBy(*order_cols).withColumns(
            {"_part": F.spark_partition_id(), "_tick": F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_part").agg(F.min("_tick"), F.expr("count(1)")).collect()
    )
    starts = list(
        accumulate((row_count for _, _, row_count in partition_stats), initial=0)
    )
    offsets_sql = ", ".join(
        f"{partition_id}, {start - min_id}L"
        for (partition_id, min_id, _), start in zip(partition_stats, starts)
    )
    row_number = F.expr(
        f"_tick + map({offsets_sql})[_part]" if partition_stats else "_tick"
    )
    return CountedFrame(
        sorted_df.withColumn(output_col, row_number).drop("_part", "_tick"), starts[-1]
    )


def with_running_total(
    df: DataFrame,
    key_col: str,
    order_cols: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of ``value_col`` per ``key_col``. Key values must be short and non-null.

    Rows are range-partitioned, so a hot key spans many tasks. Only the first key in a partition can have
    rows in earlier partitions, so there is at most one carry-over sum per partition.
    """
    partitioned = materialize(
        df.repartitionByRange(key_col, *order_cols).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    preceding_window = (
        Window.partitionBy(key_col)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(key_col, "_range")
        .agg(F.sum(F.sum(value_col)).over(preceding_window).alias("_carried"))
        .dropna()
    )
    running_window = (
        Window.partitionBy(key_col, "_range")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.join(F.broadcast(offsets), [key_col, "_range"], "left")
        .withColumn(
            output_col, F.sum(value_col).over(running_window) + F.zeroifnull("_carried")
        )
        .drop("_range", "_carried")
    )


def deterministic_uniform(key_cols: Sequence[str], salt: str, seed: int = 0) -> Column:
    """Return a uniform value in [0, 1) hashed from the row's keys, stable across retries and repartitioning.

    Different salts produce independent values.
    """
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(f"{salt}:{seed}"), *key_cols), 11
    ) / float(1 << 53)
