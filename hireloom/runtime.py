"""Helpers for shared scratch directories, reliable checkpoints and broadcast size checks."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, NamedTuple

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, NumericType

from hireloom.functions.text import quote_identifier

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 64 << 20
# Values inlined into a query plan as literals may use only this fraction of the broadcast limits.
LITERAL_SHARE = 0.05


class CountedFrame(NamedTuple):
    """A materialized DataFrame and its row count."""

    frame: DataFrame
    rows: int


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out, and then gets a temporary folder for as long as the process runs.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="hireloom-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def get_observed_metrics(observation: Observation) -> dict[str, Any]:
    """Return the metrics observed in a completed query, or an empty dict if Spark pruned that subplan as empty."""
    try:
        return observation.get
    except Py4JJavaError:
        return {}


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and compute aggregate metrics in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return materialized_df, observation.get


def materialize_with_count(df: DataFrame) -> CountedFrame:
    """Materialize ``df`` and count its rows in the same pass."""
    materialized_df, metrics = materialize_with_metrics(df, rows=F.expr("count(1)"))
    return CountedFrame(materialized_df, metrics["rows"])


def is_broadcastable(rows: int, octets: int) -> bool:
    """Return whether the row count and size in bytes are within the broadcast limits."""
    return rows <= MAX_BROADCAST_ROWS and octets <= MAX_BROADCAST_BYTES


def _estimate_size_bytes(df: DataFrame) -> Column:
    """Build an aggregate expression that estimates the size of ``df`` in bytes."""

    def column_size_sql(name: str, data_type: DataType) -> str:
        if isinstance(data_type, NumericType):
            return "8"
        if isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, NumericType
        ):
            return f"8L * array_size({name})"
        return f"octet_length(string({name}))"

    size_exprs = (
        f"coalesce({column_size_sql(quote_identifier(field.name), field.dataType)}, 0L)"
        for field in df.schema
    )
    return F.expr(f"coalesce(sum({' + '.join(size_exprs)}), 0)")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if it is within the broadcast limits.

    Larger inputs fall back to a shuffle join, where adaptive query execution handles skewed keys.
    """
    materialized_df, size_metrics = materialize_with_metrics(
        df, rows=F.expr("count(1)"), octets=_estimate_size_bytes(df)
    )
    return (
        F.broadcast(materialized_df)
        if is_broadcastable(**size_metrics)
        else materialized_df
    )


def collect_if_small(df: DataFrame, fraction: float = 1.0) -> pa.Table | None:
    """Collect ``df`` as an Arrow table if it fits in ``fraction`` of the broadcast limits, else return ``None``.

    The size is measured on the executors before any rows are collected to the driver.
    """
    row_count, size_bytes = df.agg(
        F.expr("count(1)"), _estimate_size_bytes(df)
    ).collect()[0]
    return (
        df.toArrow()
        if is_broadcastable(row_count / fraction, size_bytes / fraction)
        else None
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a file scan to the default parallelism if it has at most half that many partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 <= parallelism
        else df
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any]
) -> tuple[Any, ...]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return tuple(future.result() for future in futures)
