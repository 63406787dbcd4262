"""Block nested loop join of two materialized tables, without shuffling a copy of the rows for every tile.

The left table is serialized into blocks called bands. Each task holds one band in memory and streams a partition of
the right table, block by block, from where it is stored. Disk usage therefore grows with the size of the tables
rather than with their cross product.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from hireloom.operators.tiles import TileKernel
from hireloom.runtime import CountedFrame, materialize

BlockJoinKernel = Callable[[pa.Table, Iterable[pa.Table]], Iterator[pa.Table]]

_TASKS_PER_CORE = 2


class BlockSizes(NamedTuple):
    """The number of rows from each table that a task processes at a time."""

    left: int
    right: int


def iter_blocks(
    batches: Iterable[pa.RecordBatch], block_size: int
) -> Iterator[pa.Table]:
    """Regroup record batches into tables of ``block_size`` rows. The last table may be smaller."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        while sum(map(len, buffered)) >= block_size:
            table = pa.Table.from_batches(buffered)
            yield table.slice(0, block_size).combine_chunks()
            buffered = table.slice(block_size).to_batches()
    if any(map(len, buffered)):
        yield pa.Table.from_batches(buffered).combine_chunks()


def make_blockwise_kernel(
    kernel: BlockJoinKernel, block_sizes: BlockSizes
) -> TileKernel:
    """Wrap ``kernel`` to process a tile in blocks, so its working memory depends on the block size, not the tile size."""

    def run_tile(left: pa.Table, right: pa.Table) -> Iterator[pa.Table]:
        for left_block in _split_evenly(left, block_sizes.left):
            yield from kernel(left_block, _split_evenly(right, block_sizes.right))

    return run_tile


def block_nested_loop_join(
    left: CountedFrame,
    right: DataFrame,
    block_sizes: BlockSizes,
    kernel: BlockJoinKernel,
    schema: StructType | str,
) -> DataFrame:
    """Call ``kernel`` with each left band and a stream of right blocks, covering every pair of rows exactly once."""

    def serialize_left_band(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if buffered := list(batches):
            yield pa.record_batch(
                {"band": _serialize_table(pa.Table.from_batches(buffered))}
            )

    def serialize_right_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for index, block in enumerate(iter_blocks(batches, block_sizes.right)):
            yield pa.record_batch(
                {"opens": [index == 0], "block": _serialize_table(block)}
            )

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        joined_rows = (
            row for batch in batches for row in zip(batch["band"], batch["block"])
        )
        for band, first_block in islice(joined_rows, 1):
            blocks = chain([first_block], (block for _, block in joined_rows))
            for result in kernel(
                _deserialize_table(band), map(_deserialize_table, blocks)
            ):
                yield from result.to_batches()

    num_bands = max(math.ceil(left.rows / block_sizes.left), 1)
    bands = materialize(
        left.frame.repartition(num_bands).mapInArrow(serialize_left_band, "band binary")
    )
    num_right_partitions = math.ceil(
        _TASKS_PER_CORE * right.sparkSession.sparkContext.defaultParallelism / num_bands
    )
    # The hint gives each task one partition from each side, and so a single band, which only needs to be sent once.
    return (
        right.coalesce(num_right_partitions)
        .mapInArrow(serialize_right_blocks, "opens boolean, block binary")
        .crossJoin(bands.hint("shuffle_replicate_nl"))
        .selectExpr("IF(opens, band, NULL) AS band", "block")
        .mapInArrow(join_partition, schema)
    )


def _split_evenly(table: pa.Table, max_rows: int) -> Iterator[pa.Table]:
    return iter_blocks(
        table.to_batches(), math.ceil(len(table) / math.ceil(len(table) / max_rows))
    )


def _serialize_table(table: pa.Table) -> pa.Array:
    """Serialize a table to a single binary value in the Arrow IPC stream format."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    # Pass bytes to avoid a memory leak: Arrow never releases a memoryview that it has converted.
    return pa.array([sink.getvalue().to_pybytes()], pa.binary())


def _deserialize_table(value: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(value.as_buffer()).read_all()
