"""Inner-product search between two tables of vectors, neither of which has to fit on one machine.

Each row has a ``vector``, which is scaled to length one where ``unit`` is true, and an ``offset``. A query
and an item score the inner product of their vectors plus both offsets. All other columns are carried
into the result.

Up to a bounded number of pairs, the tables simply meet in tiles. Beyond that the items are divided into
cells around pivots, and each cell into bands. A query first learns from its own cell what score it can count
on, then visits only the bands that could match that score. A sample of the queries tries this beforehand, and
if it saves no work, the tables meet whole after all. The result is the same either way.

Tiles are shuffled copies. Long vectors, and two tables that both exceed a tile and must meet whole, would fill
the disk with those, so there the stored items are swept past the queries instead.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hireloom.functions.arrays import to_matrix, unit_rows
from hireloom.functions.cells import Bands, Cells, Layout
from hireloom.functions.scoring import (
    LEVELS_PER_UNIT,
    Pairs,
    Points,
    best_pairs,
    keep_best,
    level_start,
)
from hireloom.operators.numbering import uniform_draw
from hireloom.operators.ranking import top_per_group
from hireloom.operators.sweep import Step, SweepKernel, in_steps, sweep
from hireloom.operators.tiles import (
    Sides,
    Tiles,
    salted,
    tile_all,
    tile_cells,
    with_salt,
)
from hireloom.runtime import Counted, materialize, materialize_measured
from hireloom.schemas import DOUBLE, INT, struct_of

MAX_CELLS = 2048
_SAMPLE_PER_CELL = 48
_CALIBRATION_QUERIES = 256
# Tiles skip many hopeless pairs by themselves, so routing wins only below this share of their nominal cost.
_BREAK_EVEN = 0.7
_ROUTES_AT_ONCE = 1 << 20
_SEARCH_COLUMNS = ("vector", "unit", "offset", "floor", "salt", "cell", "band", "tile")

# Marks the cells or bands that each query should visit, given the queries and their floors.
Router = Callable[[Points, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class SearchTuning:
    """When dividing the items pays for its extra passes, and how large tiles get. Results do not depend on it.

    Sending a query to one more band costs about as much as scoring ``pairs_per_visit`` pairs. Vectors count as
    long if a full tile of them would exceed ``numbers_per_side``. A task scores one ``step`` of rows at a time.
    """

    prune_from_pairs: int = 5_000_000_000
    pairs_per_visit: int = 3000
    always_prune: bool = False
    sides: Sides = Sides(3072, 49152)
    numbers_per_side: int = 8_000_000
    step: Step = Step(8192, 16384)
    numbers_per_step: int = 3_000_000


class _Division(NamedTuple):
    """The items with their ``cell`` and ``band``, summaries of both, and the sizes of the bands as a table."""

    items: DataFrame
    cells: Cells
    bands: Bands
    sizes: DataFrame


def _vectors(
    vector: pa.Array | pa.ChunkedArray, unit: pa.Array | pa.ChunkedArray
) -> np.ndarray:
    return unit_rows(to_matrix(vector)) if pc.any(unit).as_py() else to_matrix(vector)


def points(rows: pa.Table) -> Points:
    """The vectors and offsets of one side of a tile."""
    return Points(_vectors(rows["vector"], rows["unit"]), np.asarray(rows["offset"]))


def best_first(score: str, ties: Sequence[str]) -> list[Column]:
    """By score rounded to six decimals, descending, then by the tie columns with nulls last."""
    return [
        F.expr(f"rint({score} * {LEVELS_PER_UNIT}D)").desc(),
        *map(F.asc_nulls_last, ties),
    ]


def _carried(frame: DataFrame) -> StructType:
    return frame.drop(*_SEARCH_COLUMNS).schema


def _sample(table: Counted, rows: int) -> DataFrame:
    """At most ``rows`` rows, picked by their content so that every run picks the same."""
    draw = uniform_draw([*_carried(table.frame).names, "vector"], "sample")
    return table.frame.filter(draw < 2 * rows / table.rows).orderBy(draw).limit(rows)


def _per_key(rows: DataFrame, keys: str) -> DataFrame:
    """Each row once per element of the array column ``keys``, in a cell of its own for that element."""
    return (
        rows.withColumn(keys, F.explode(keys))
        .withColumn("cell", F.concat_ws(":", "cell", keys))
        .drop(keys)
    )


def _tie_ranks(items: pa.Table, ties: Sequence[str], versioned: bool) -> np.ndarray:
    """Each item's place in tie order; the versions of an item share theirs."""
    if versioned:
        return pc.rank(items[ties[0]], tiebreaker="min").to_numpy().astype(int) - 1
    return np.argsort(
        pc.sort_indices(items, [(name, "ascending") for name in ties]).to_numpy()
    )


def _best_in_blocks(
    queries: pa.Table,
    blocks: Iterable[pa.Table],
    k: int,
    ties: Sequence[str],
    versioned: bool,
) -> tuple[pa.Table, Pairs]:
    """Each query's best pairs over one or more blocks of items, with the item's carried columns for each pair.

    Only the lists so far outlast a block, and their last scores are the floors for the next one.
    """
    floors = (
        queries["floor"].to_numpy().copy()
        if "floor" in queries.column_names
        else np.full(len(queries), -np.inf)
    )
    asking, listed, best = points(queries), None, None
    for items in blocks:
        found = best_pairs(
            asking, points(items), floors, k, _tie_ranks(items, ties, versioned)
        )
        entering = items.select(
            [name for name in items.column_names if name not in _SEARCH_COLUMNS]
        ).take(found.items)
        if best is None:
            listed, best = entering, found
        elif len(entering):
            listed = pa.concat_tables([listed, entering]).combine_chunks()
            places = np.split(np.arange(len(listed)), [len(best.items)])
            both = [
                pairs._replace(items=rows) for pairs, rows in zip((best, found), places)
            ]
            best = keep_best(both, k, _tie_ranks(listed, ties, versioned))
            listed = listed.take(best.items)
        last = best.at_place(k - 1)
        floors[last.queries] = last.scores
    return listed, best


class VectorIndex:
    """Items, stored once, that any number of query tables can be run against.

    Equal scores are ordered by the ``ties`` columns. If ``versioned``, rows that agree in the first of
    them are versions of one item, which takes one place with its best score. Query tables must come from
    ``salted`` and be distinct in their carried columns. ``unit`` must be constant within a table.
    """

    def __init__(
        self,
        items: DataFrame,
        ties: Sequence[str],
        *,
        versioned: bool = False,
        tuning: SearchTuning = SearchTuning(),
    ):
        stored, size = materialize_measured(
            with_salt(items),
            rows=F.expr("count(1)"),
            width=F.expr("coalesce(max(array_size(vector)), 1)"),
        )
        longest_side = min(
            tuning.sides.largest, tuning.numbers_per_side // size["width"]
        )
        self._items = Counted(stored, size["rows"])
        self._sides = Sides(min(tuning.sides.smallest, longest_side), longest_side)
        self._step = Step(
            *(
                min(rows, math.ceil(tuning.numbers_per_step / size["width"]))
                for rows in tuning.step
            )
        )
        self._long = longest_side < tuning.sides.largest
        self._ties = tuple(ties)
        self._versioned = versioned
        self._tuning = tuning

    def top_k(self, queries: Counted, k: int) -> DataFrame:
        """Each query's exact ``k`` best items, with ``score`` and ``rank``; none below its ``floor``, if it has one."""
        plain = self.all_tiles(queries)
        tiles = (
            plain
            if self._long and not self._tuning.always_prune
            else self._cheaper_than(plain, queries, k)
        )
        bulky = self._long and (
            queries.rows > self._step.left or self._items.rows > self._step.right
        )
        if tiles is plain and (
            bulky or min(queries.rows, self._items.rows) > self._sides.largest
        ):
            return self._swept(queries, k)
        return (
            self._best_per_tile(tiles, k)
            if tiles is plain and plain.left_whole
            else self._merged(tiles, k)
        )

    def top_k_sharing(self, queries: Counted, keys: str, k: int) -> DataFrame:
        """Each query's exact ``k`` best among the items that share an element of the array column ``keys``."""
        return self._merged(
            self._cheaper_than(self.all_tiles(queries, keys), queries, k, keys),
            k,
            may_repeat=True,
        )

    def top_k_nearby(self, queries: Counted, k: int, recall: float) -> DataFrame:
        """Each query's ``k`` best items in its nearest cells, with true scores.

        The number of cells to visit is the smallest that finds ``recall`` of the exact lists of a sample
        of the queries.
        """
        if not (queries.rows and self._items.rows):
            return self.top_k(queries, k)
        return self._merged(
            self._nearby(queries.frame, self._visits_needed(queries, k, recall), k), k
        )

    def all_tiles(self, queries: Counted, keys: str | None = None) -> Tiles:
        """Tiles that between them hold every pair exactly once, or once per shared element of ``keys``."""
        if keys is None:
            return tile_all(queries, self._items, self._sides)
        left, right = (
            _per_key(table.frame.withColumn("cell", F.lit(0)), keys)
            for table in (queries, self._items)
        )
        return tile_cells(left, right, self._sides)

    def tiles_reaching(self, queries: Counted, score: float) -> Tiles:
        """Tiles that between them hold every pair scoring at least ``score``, each exactly once."""
        queries = Counted(
            queries.frame.withColumn("floor", F.lit(float(score))), queries.rows
        )
        return self._cheaper_than(self.all_tiles(queries), queries)

    def apply_reaching(
        self, queries: Counted, score: float, kernel: SweepKernel, schema: StructType
    ) -> DataFrame:
        """Call ``kernel`` so that it meets every pair scoring at least ``score`` exactly once.

        Tiles hold a copy of a query for every part of the items that it visits, pruned or not. So only one step's
        worth of queries goes to tiles, and past any more the stored items are swept.
        """
        if (
            self._long or queries.rows > self._step.left
        ) and not self._tuning.always_prune:
            return sweep(queries, self._items.frame, self._step, kernel, schema)
        return self.tiles_reaching(queries, score).apply(
            in_steps(kernel, self._step), schema
        )

    def _cheaper_than(
        self,
        plain: Tiles,
        queries: Counted,
        k: int | None = None,
        keys: str | None = None,
    ) -> Tiles:
        """Pruned tiles if a sample shows that all their passes together cost less than ``plain``, else ``plain``."""

        def cost(*passes: Tiles) -> float:
            return sum(
                tiles.pairs + tiles.visits * self._tuning.pairs_per_visit
                for tiles in passes
            )

        def pays() -> bool:
            sample = salted(_sample(queries, _CALIBRATION_QUERIES))
            return cost(
                *self.pruned_passes(sample.frame, k, keys)
            ) < _BREAK_EVEN * cost(self.all_tiles(sample, keys))

        large = plain.pairs > max(
            self._tuning.prune_from_pairs,
            2 * plain.visits * self._tuning.pairs_per_visit,
        )
        if plain.pairs and (self._tuning.always_prune or (large and pays())):
            return self.pruned_passes(queries.frame, k, keys)[-1]
        return plain

    def pruned_passes(
        self, queries: DataFrame, k: int | None, keys: str | None = None
    ) -> list[Tiles]:
        """The tiles that raise each query's floor to a k-th best score, if ``k`` is given, then those within reach."""
        if "floor" not in queries.columns:
            queries = queries.withColumn("floor", F.lit(-math.inf))
        passes, bands = [], self._division.bands
        if k:
            passes.append(
                self._nearby(
                    queries.withColumn("query_salt", F.col("salt")),
                    1,
                    1,
                    keys,
                    one_band=True,
                )
            )
            queries = self._with_raised_floors(queries, passes[0], k)

        def reachable(asking: Points, floors: np.ndarray) -> np.ndarray:
            return bands.ceilings(*asking) >= level_start(floors)[:, None]

        return [*passes, self._routed(queries, "band", bands.numbers, reachable, keys)]

    @cached_property
    def _division(self) -> _Division:
        """Divide the items into at most ``MAX_CELLS`` cells, around pivots found in a bounded sample."""
        items = self._items.frame
        wanted = min(math.isqrt(self._items.rows) // 16 + 4, MAX_CELLS)
        sample = (
            _sample(self._items, wanted * _SAMPLE_PER_CELL).toArrow()
            or items.limit(1).toArrow()
        )
        layout = Layout(*points(sample), wanted)

        @F.arrow_udf("cell int, band int, length double, along double, off double")
        def locate(vector: pa.Array, unit: pa.Array, offset: pa.Array) -> pa.Array:
            return pa.record_batch(
                layout.locate(_vectors(vector, unit), np.asarray(offset))
            ).to_struct_array()

        located = materialize(
            items.withColumn("located", locate("vector", "unit", "offset"))
        )
        extremes = (F.min("along"), *map(F.max, ("along", "off", "length", "offset")))
        by_band = located.select("located.*", "offset").groupBy("band", "cell")
        summary = (
            by_band.agg(*extremes, F.expr("count(1) AS count"))
            .toArrow()
            .sort_by("band")
        )
        *measures, sizes = map(np.asarray, summary.columns)
        numbers, cell_of = np.unique(summary["cell"], return_inverse=True)
        return _Division(
            located.select(*items.columns, "located.cell", "located.band"),
            Cells(numbers, layout.pivots[numbers], np.bincount(cell_of, sizes)),
            Bands(layout.pivots, *measures),
            items.sparkSession.createDataFrame(
                summary.select(["cell", "band", "count"])
            ),
        )

    def _routed(
        self,
        queries: DataFrame,
        by: str,
        places: np.ndarray,
        router: Router,
        keys: str | None,
        one_band: bool = False,
    ) -> Tiles:
        """Tiles in which each query meets those ``places``, values of the column ``by``, that the router picks."""
        at_once = max(_ROUTES_AT_ONCE // len(places), 1)

        @F.arrow_udf("array<int>")
        def pick_places(
            vector: pa.Array, unit: pa.Array, offset: pa.Array, floor: pa.Array
        ) -> pa.Array:
            asking = Points(_vectors(vector, unit), np.asarray(offset))
            floors = np.asarray(floor)
            routes = []
            for start in range(0, len(floors), at_once):
                picked = router(
                    asking.take(slice(start, start + at_once)),
                    floors[start : start + at_once],
                )
                ends = np.cumsum([0, *picked.sum(axis=1)], dtype=np.int32)
                routes.append(
                    pa.ListArray.from_arrays(ends, places[np.nonzero(picked)[1]])
                )
            return pa.concat_arrays(routes)

        floor = F.col("floor") if "floor" in queries.columns else F.lit(-math.inf)
        routed = materialize(
            queries.withColumn("cell", pick_places("vector", "unit", "offset", floor))
        )
        visits = routed.withColumn("cell", F.explode("cell"))
        items = self._division.items.withColumn("cell", F.col(by)).drop("band")
        if keys:
            return tile_cells(
                _per_key(visits, keys),
                _per_key(items, keys),
                self._sides,
                one_band=one_band,
            )
        sizes = self._division.sizes.withColumn("cell", F.col(by))
        return tile_cells(
            visits, items, self._sides, right_sizes=sizes, one_band=one_band
        )

    def _nearby(
        self,
        queries: DataFrame,
        visits: int,
        k: int,
        keys: str | None = None,
        one_band: bool = False,
    ) -> Tiles:
        """Tiles in which each query meets its nearest cells, and more while those hold fewer than ``k`` items."""
        cells = self._division.cells
        return self._routed(
            queries,
            "cell",
            cells.numbers,
            lambda asking, _: cells.nearest(asking.vectors, visits, k),
            keys,
            one_band,
        )

    def _with_raised_floors(
        self, queries: DataFrame, tiles: Tiles, k: int
    ) -> DataFrame:
        """Queries whose ``floor`` is at least their k-th best score in any of the tiles."""
        ties, versioned = self._ties, self._versioned

        def kth_scores(
            asking: pa.Table, blocks: Iterable[pa.Table]
        ) -> Iterator[pa.Table]:
            last = _best_in_blocks(asking, blocks, k, ties, versioned)[1].at_place(
                k - 1
            )
            yield pa.table(
                {"salt": asking["query_salt"].take(last.queries), "kth": last.scores}
            )

        per_tile = tiles.apply(
            in_steps(kth_scores, self._step), "salt long, kth double"
        )
        reached = per_tile.groupBy("salt").agg(F.max("kth").alias("kth"))
        return (
            queries.join(reached, "salt", "left")
            .withColumn("floor", F.greatest("floor", "kth"))
            .drop("kth")
        )

    def _lister(
        self, queries: DataFrame, items: DataFrame, k: int
    ) -> tuple[SweepKernel, StructType]:
        """A kernel that lists each query's ``k`` best of the items it is given, and the schema of those lists."""
        ties, versioned = self._ties, self._versioned
        query_fields = _carried(queries)
        item_fields = _carried(items)

        def list_best(
            asking: pa.Table, blocks: Iterable[pa.Table]
        ) -> Iterator[pa.Table]:
            listed, best = _best_in_blocks(asking, blocks, k, ties, versioned)
            yield pa.table(
                {name: asking[name].take(best.queries) for name in query_fields.names}
                | {name: listed[name] for name in item_fields.names}
                | {
                    "score": best.scores,
                    "rank": pa.array(best.places() + 1, pa.int32()),
                }
            )

        return list_best, StructType(
            [*query_fields, *item_fields, *struct_of(score=DOUBLE, rank=INT)]
        )

    def _best_per_tile(self, tiles: Tiles, k: int) -> DataFrame:
        """Each tile's ``k`` best items per query, with their ``score`` and their ``rank`` in that tile."""
        list_best, schema = self._lister(tiles.left, tiles.right, k)
        return tiles.apply(in_steps(list_best, self._step), schema)

    def _swept(self, queries: Counted, k: int) -> DataFrame:
        """The ``k`` best per query over all items, which are read where they are stored."""
        items = self._items.frame
        found = sweep(
            queries, items, self._step, *self._lister(queries.frame, items, k)
        )
        return self._ranked(
            found, _carried(queries.frame).names, _carried(items).names, k
        )

    def _merged(self, tiles: Tiles, k: int, may_repeat: bool = False) -> DataFrame:
        """The ``k`` best per query over all its tiles; ``may_repeat`` if two tiles can hold the same pair."""
        query = _carried(tiles.left).names
        item = _carried(tiles.right).names
        return self._ranked(self._best_per_tile(tiles, k), query, item, k, may_repeat)

    def _ranked(
        self,
        lists: DataFrame,
        query: Sequence[str],
        item: Sequence[str],
        k: int,
        may_repeat: bool = False,
    ) -> DataFrame:
        """One list per query from its several partial ``lists``."""
        found = lists.drop("rank").repartition(*query)
        if may_repeat or self._versioned:
            found = found.groupBy(*query, *item).agg(F.max("score").alias("score"))
        return top_per_group(found, query, best_first("score", self._ties), k)

    def _visits_needed(self, queries: Counted, k: int, recall: float) -> int:
        items, cells, *_ = self._division
        sample, sampled = salted(_sample(queries, _CALIBRATION_QUERIES))
        numbered = sample.selectExpr(
            "salt AS query", "salt", "vector", "unit", "offset"
        )
        marked = Counted(items.withColumnRenamed("cell", "found_in"), self._items.rows)
        exact = self._merged(
            tile_all(Counted(numbered, sampled), marked, self._sides), k
        )
        found = (
            exact.select("query", "found_in")
            .join(F.broadcast(numbered), "query")
            .toArrow()
        )
        vectors = points(found).vectors
        places = cells.places(vectors)[
            np.arange(len(found)), np.searchsorted(cells.numbers, found["found_in"])
        ]
        # A zero vector scores the same everywhere, so any cell serves it.
        places = places[vectors.any(axis=1)]
        return (
            int(np.quantile(places, recall, method="higher")) + 1 if len(places) else 1
        )
