"""Skew-resistant joins that partition two tables into tiles of bounded size.

Rows are joined only within a *cell*, a join key such as a shared word or a region of the vector space. Each
cell is split into a grid based on its row counts, and each row is salted into one band (row or column) of that
grid. A hot key is thus spread over many balanced tasks, and each left-right pair in a cell occurs in exactly one
tile (Okcan and Riedewald, "Processing Theta-Joins using MapReduce", 2011).
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hireloom.runtime import (
    CountedFrame,
    is_broadcastable,
    materialize_with_count,
    materialize_with_metrics,
)

TileKernel = Callable[[pa.Table, pa.Table], Iterator[pa.Table]]


class TileLimits(NamedTuple):
    """Lower and upper bounds on the number of rows that a tile takes from each table."""

    smallest: int
    largest: int


JOIN_TILE_LIMITS = TileLimits(1024, 8192)

_TILES_PER_CORE = 3
# Cost of replicating a left row relative to a right row; higher because its partial results must be merged.
_LEFT_COST = 4
_MAX_TASKS = 200_000
_MAX_COPIES_IN_PLACE = 16
_TILE_KEYS = ("cell", "tile")


def with_salt(df: DataFrame) -> DataFrame:
    """Add a unique ``salt`` that assigns each row to a band. Materialize it before use; its values do not affect results."""
    return df.withColumn("salt", F.expr("xxhash64(monotonically_increasing_id())"))


def materialize_salted(df: DataFrame) -> CountedFrame:
    """Salt, materialize and count a DataFrame to prepare it for tiling."""
    return materialize_with_count(with_salt(df))


@dataclass(frozen=True)
class Tiles:
    """Two tables whose rows have been replicated to their tiles.

    ``left_whole`` is true if no cell splits its right rows across tiles. ``pairs`` is the total number of row pairs,
    and ``visits`` is the number of left rows, counted once per cell they belong to.
    """

    left: DataFrame
    right: DataFrame
    tasks: int
    left_whole: bool
    pairs: float
    visits: int

    def join(self) -> DataFrame:
        """Equi-join the two tables on ``cell``."""
        left, right = (
            side.repartition(self.tasks, *_TILE_KEYS)
            for side in (self.left, self.right)
        )
        return left.join(right.hint("shuffle_hash"), list(_TILE_KEYS)).drop("tile")

    def apply(self, kernel: TileKernel, schema: StructType | str) -> DataFrame:
        """Call ``kernel`` with the left and right rows of each tile, without materializing the pairs as Spark rows."""

        def run_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # Split each batch as it arrives, so that only one copy of the tile is held in memory.
            split_batches = [
                (_extract_side(batch, "left"), _extract_side(batch, "right"))
                for batch in batches
            ]
            left, right = map(pa.Table.from_batches, zip(*split_batches))
            if len(left) and len(right):
                for result in kernel(left, right):
                    yield from result.to_batches()

        # Tiles are small in bytes but compute-heavy, so assign them to tasks round-robin.
        task_id = F.expr(f"int(pmod(hash(cell) + tile, {self.tasks}))")
        return (
            _union_sides({"left": self.left, "right": self.right})
            .withColumn("task", task_id)
            .repartitionById(self.tasks, "task")
            .groupBy("task", *_TILE_KEYS)
            .applyInArrow(run_tile, schema)
        )


def tile_cross_join(
    left: CountedFrame, right: CountedFrame, limits: TileLimits
) -> Tiles:
    """Tile two salted tables as a single cell, choosing the grid that keeps the cores busy with the least replication."""
    min_grid_rows, min_grid_cols = (
        max(math.ceil(table.rows / limits.largest), 1) for table in (left, right)
    )
    parallelism = min(
        _get_parallelism(left.frame),
        (_LEFT_COST * left.rows + right.rows) // limits.smallest + 1,
    )
    grid_rows, grid_cols = min(
        (
            (max(divisor, min_grid_rows), max(parallelism // divisor, min_grid_cols))
            for divisor in _get_divisors(parallelism)
        ),
        key=lambda shape: _LEFT_COST * left.rows * shape[1] + right.rows * shape[0],
    )
    grid_exprs = ("*", "0 AS cell", f"{grid_rows}L AS down", f"{grid_cols}L AS across")
    workload = left.rows * right.rows, left.rows
    return _replicate_to_tiles(
        left.frame.selectExpr(*grid_exprs),
        right.frame.selectExpr(*grid_exprs),
        grid_rows,
        grid_cols,
        grid_rows * grid_cols,
        *workload,
    )


def tile_by_cell(
    left: DataFrame,
    right: DataFrame,
    limits: TileLimits,
    *,
    right_sizes: DataFrame | None = None,
    one_band: bool = False,
) -> Tiles:
    """Tile two salted tables by their ``cell`` column. Pass ``right_sizes`` to skip counting the right rows per cell.

    With ``one_band``, each left row is paired with only one band of the right rows in its cell.
    """
    right_sizes = right.groupBy("cell").count() if right_sizes is None else right_sizes
    cell_sizes, metrics = materialize_with_metrics(
        left.selectExpr("cell", "1L AS left_rows")
        .unionByName(
            right_sizes.selectExpr("cell", "count AS right_rows"),
            allowMissingColumns=True,
        )
        .groupBy("cell")
        .agg(
            F.sum("left_rows").alias("left_rows"),
            F.sum("right_rows").alias("right_rows"),
        )
        .filter("left_rows > 0 AND right_rows > 0"),
        cells=F.expr("count(1)"),
        octets=F.expr("coalesce(sum(octet_length(string(cell))), 0)"),
        pairs=F.expr("coalesce(sum(double(left_rows) * right_rows), 0)"),
        rows=F.expr("coalesce(sum(left_rows + right_rows), 0)"),
        visits=F.expr("coalesce(sum(left_rows), 0)"),
        most_left=F.expr("coalesce(max(left_rows), 0)"),
        most_right=F.expr("coalesce(max(right_rows), 0)"),
    )
    height, width = _shape(left, metrics["pairs"], metrics["most_right"], limits)
    grid = cell_sizes.selectExpr(
        "cell",
        f"ceil(left_rows / {height}) AS down",
        f"ceil(right_rows / {width}) AS across",
    )
    if is_broadcastable(metrics["cells"], metrics["octets"]):
        grid = F.broadcast(grid)
    left = left.join(grid, "cell")
    right = right.join(grid, "cell")
    grid_rows = math.ceil(metrics["most_left"] / height)
    grid_cols = math.ceil(metrics["most_right"] / width)
    num_pairs = metrics["pairs"]
    if one_band:
        left = left.withColumn("across", F.lit(1))
        right = right.filter("pmod(salt, across) = 0").withColumn("across", F.lit(1))
        grid_cols = 1
        num_pairs = min(num_pairs, metrics["visits"] * width)
    # Small cells share a task, so derive the task count from the pair and row counts rather than the tile count.
    parallelism = min(_get_parallelism(left), metrics["rows"] / limits.smallest)
    num_tasks = math.ceil(
        max(
            num_pairs / (height * width),
            metrics["rows"] / limits.largest,
            parallelism,
            1,
        )
    )
    return _replicate_to_tiles(
        left, right, grid_rows, grid_cols, num_tasks, num_pairs, metrics["visits"]
    )


def _get_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def _get_divisors(number: int) -> list[int]:
    return [divisor for divisor in range(1, number + 1) if number % divisor == 0]


def _shape(
    df: DataFrame, num_pairs: float, max_right_rows: int, limits: TileLimits
) -> tuple[int, int]:
    """Return the left and right row counts of a tile.

    Larger tiles need less replication, so pick the largest size that still gives every core a few tiles.
    """
    area = max(
        int(num_pairs) // (_TILES_PER_CORE * _get_parallelism(df)), limits.smallest**2
    )
    width = min(math.isqrt(_LEFT_COST * area), limits.largest, max(max_right_rows, 1))
    return min(max(area // width, 1), limits.largest), width


def _replicate_to_tiles(
    left: DataFrame,
    right: DataFrame,
    grid_rows: int,
    grid_cols: int,
    num_tasks: int,
    num_pairs: float,
    num_visits: int,
) -> Tiles:
    """Replicate each left row across one row of its cell's grid, and each right row down one column."""
    num_tasks = min(num_tasks, _MAX_TASKS)

    def replicate(df: DataFrame, num_copies: int, tile_ids_expr: str) -> DataFrame:
        if num_copies > _MAX_COPIES_IN_PLACE:
            df = df.repartition(
                max(num_tasks // _TILES_PER_CORE, _get_parallelism(df)), "salt"
            )
        return df.withColumn("tile", F.expr(f"explode({tile_ids_expr})")).drop(
            "salt", "down", "across"
        )

    left_tile_ids = (
        "sequence(pmod(salt, down) * across, (pmod(salt, down) + 1) * across - 1)"
    )
    right_tile_ids = "sequence(pmod(salt, across), down * across - 1, bigint(across))"
    return Tiles(
        replicate(left, grid_cols, left_tile_ids),
        replicate(right, grid_rows, right_tile_ids),
        num_tasks,
        grid_cols <= 1,
        num_pairs,
        num_visits,
    )


def _union_sides(dfs_by_side: dict[str, DataFrame]) -> DataFrame:
    """Union both tables, tagging each row with its ``side`` and padding the other side's columns.

    Array columns are padded with empty arrays instead of nulls, because Spark is slow to write runs of null lists to Arrow.
    """

    def get_padding_expr(dtype: str) -> str:
        return "array()" if dtype.startswith("array") else "NULL"

    def align_schema(source_side: str) -> DataFrame:
        columns = [
            f"{name if side == source_side else get_padding_expr(dtype)} AS {side}_{name}"
            for side, df in dfs_by_side.items()
            for name, dtype in df.drop(*_TILE_KEYS).dtypes
        ]
        return dfs_by_side[source_side].selectExpr(
            *_TILE_KEYS, f"'{source_side}' AS side", *columns
        )

    return align_schema("left").union(align_schema("right"))


def _extract_side(batch: pa.RecordBatch, side: str) -> pa.RecordBatch:
    column_mapping = {
        name: name.removeprefix(f"{side}_")
        for name in batch.column_names
        if name.startswith(f"{side}_")
    }
    return (
        batch.select(list(column_mapping))
        .rename_columns(column_mapping)
        .filter(pc.equal(batch["side"], side))
    )
