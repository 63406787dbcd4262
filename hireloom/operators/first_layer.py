"""Training-time storage for the first layer, which has one row per feature and so grows with the vocabulary.

A layer within the broadcast limits is broadcast to every task as an array. A larger one is stored as a DataFrame
and joined so that each shard receives only the rows it uses. In both cases, tasks return per-row updates, which
are summed by feature.
"""

import io
from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.functions.arrays import to_matrix, to_vectors
from hireloom.operators.examples import Examples
from hireloom.operators.joins import skew_aware_join
from hireloom.runtime import is_broadcastable, materialize, materialize_with_count
from hireloom.sources.folders import Folder

# Takes a shard, its sorted feature indices and their weights, and returns (feature, values) rows to sum across
# shards. Feature rows are added to the layer; extra rows, indexed past the last feature, are returned to the caller.
ShardTask = Callable[[pa.Table, np.ndarray, np.ndarray], pa.RecordBatch]
_ROW_SCHEMA = "feature long, values array<float>"
_MAX_BATCH_BYTES = 2 << 20


def _split_into_batches(rows: pa.RecordBatch) -> list[pa.RecordBatch]:
    """Split rows into batches of bounded size, since a consumer loads a whole batch into memory."""
    rows_per_batch = len(rows) * _MAX_BATCH_BYTES // max(rows.nbytes, 1) + 1
    return [
        rows.slice(start, rows_per_batch)
        for start in range(0, len(rows), rows_per_batch)
    ]


def _sum_updates_by_feature(updates: DataFrame) -> DataFrame:
    """Sum updates by feature in double precision.

    Each shard emits a feature at most once, so map-side aggregation would not reduce the shuffle.
    """

    def sum_sorted_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        last_feature, last_sum = [], []
        for batch in chain.from_iterable(map(_split_into_batches, batches)):
            features, starts = np.unique(
                np.concatenate([*last_feature, batch["feature"]]), return_index=True
            )
            sums = np.add.reduceat(
                np.concatenate([*last_sum, to_matrix(batch["values"])]), starts
            )
            # Carry over the last feature, since its rows may continue in the next batch.
            last_feature = [features[-1:]]
            last_sum = [sums[-1:]]
            yield pa.record_batch(
                {"feature": features[:-1], "values": to_vectors(sums[:-1])}
            )
        for features, sums in zip(last_feature, last_sum):
            yield pa.record_batch({"feature": features, "values": to_vectors(sums)})

    sorted_updates = updates.repartition("feature").sortWithinPartitions("feature")
    return sorted_updates.mapInArrow(
        sum_sorted_batches, "feature long, values array<double>"
    )


class BroadcastLayer(NamedTuple):
    """A first layer stored as a single array and broadcast to the tasks."""

    examples: Examples
    rows: np.ndarray

    def after(
        self, task: ShardTask, num_extra_rows: int
    ) -> tuple["BroadcastLayer", np.ndarray]:
        """Run ``task`` on every shard and return the updated layer and the sums of the extra rows."""
        broadcast_weights = self.examples.frame.sparkSession.sparkContext.broadcast(
            self.rows
        )

        def run_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if shard_batches := list(batches):
                shard = pa.Table.from_batches(shard_batches)
                features = np.unique(pc.list_flatten(shard["active"]))
                yield from _split_into_batches(
                    task(shard, features, broadcast_weights.value[features])
                )

        totals = np.zeros((len(self.rows) + num_extra_rows, self.rows.shape[1]))
        num_shards = self.examples.shards
        updates = self.examples.frame.mapInArrow(run_shard, _ROW_SCHEMA)
        if not is_broadcastable(
            num_shards * len(totals), num_shards * totals.size * self.rows.itemsize
        ):
            updates = _sum_updates_by_feature(updates)
        try:
            # Each batch comes from a single task, so it has no duplicate features and the indexed += is safe.
            for batch in filter(len, updates.toArrow().to_batches()):
                totals[batch["feature"].to_numpy()] += to_matrix(batch["values"])
        finally:
            broadcast_weights.destroy()
        weight_deltas, extra_sums = np.split(totals, [len(self.rows)])
        return (
            self._replace(rows=(self.rows + weight_deltas).astype(np.float32)),
            extra_sums,
        )

    def table(self) -> DataFrame:
        """Return the weights as a (feature, values) DataFrame."""
        arrow_table = pa.table(
            {"feature": np.arange(len(self.rows)), "values": to_vectors(self.rows)}
        )
        return self.examples.frame.sparkSession.createDataFrame(arrow_table)

    def save(self, folder: Folder, name: str) -> None:
        """Write the weights to the subfolder ``name`` as a NumPy file."""
        buffer = io.BytesIO()
        np.save(buffer, self.rows)
        folder.write_bytes(f"{name}/first-layer.npy", buffer.getvalue())

    def restored(self, folder: Folder, name: str) -> "BroadcastLayer":
        """Return a copy of the layer with the weights written by ``save``."""
        return self._replace(
            rows=np.load(io.BytesIO(folder.read_bytes(f"{name}/first-layer.npy")))
        )


class TableLayer(NamedTuple):
    """A first layer stored as a DataFrame, with (shard, feature) pairs recording which rows each shard uses."""

    examples: Examples
    rows: DataFrame
    uses: DataFrame

    def after(
        self, task: ShardTask, num_extra_rows: int
    ) -> tuple["TableLayer", np.ndarray]:
        """Run ``task`` on every shard and return the updated layer and the sums of the extra rows."""
        num_units = self.rows.select(F.size("values")).first()[0]
        num_features = self.examples.inputs

        def run_shard(shard: pa.Table, shard_weights: pa.Table) -> pa.Table:
            shard_weights = shard_weights.sort_by("feature")
            rows = to_matrix(shard_weights["values"], np.float32).reshape(-1, num_units)
            return pa.Table.from_batches(
                _split_into_batches(
                    task(shard, shard_weights["feature"].to_numpy(), rows)
                )
            )

        examples_by_shard, weights_by_shard = (
            df.repartition(self.examples.shards, "shard").groupBy("shard")
            for df in (
                self.examples.frame,
                skew_aware_join(self.uses, self.rows, ["feature"]),
            )
        )
        totals, row_count = materialize_with_count(
            _sum_updates_by_feature(
                examples_by_shard.cogroup(weights_by_shard).applyInArrow(
                    run_shard, _ROW_SCHEMA
                )
            )
        )
        extra_sums = (
            totals.filter(
                F.col("feature").between(
                    num_features, num_features + num_extra_rows - 1
                )
            )
            .toArrow()
            .sort_by("feature")
        )
        if row_count == num_extra_rows:
            return self, to_matrix(extra_sums["values"])
        updated_weights = self.rows.join(
            totals.withColumnRenamed("values", "change"), "feature", "left"
        ).selectExpr(
            "feature",
            "coalesce(zip_with(values, change, (value, step) -> float(value + step)), values) AS values",
        )
        return self._replace(rows=materialize(updated_weights)), to_matrix(
            extra_sums["values"]
        )

    def table(self) -> DataFrame:
        """Return the weights as a (feature, values) DataFrame."""
        return self.rows

    def save(self, folder: Folder, name: str) -> None:
        """Write the weights to the subfolder ``name`` as Parquet."""
        self.rows.write.parquet(f"{folder.path}/{name}/first-layer")

    def restored(self, folder: Folder, name: str) -> "TableLayer":
        """Return a copy of the layer with the weights written by ``save``."""
        return self._replace(
            rows=self.rows.sparkSession.read.parquet(
                f"{folder.path}/{name}/first-layer"
            )
        )


FirstLayer = BroadcastLayer | TableLayer


def create_first_layer(
    examples: Examples, initializer: Callable[[np.ndarray], np.ndarray]
) -> FirstLayer:
    """Create a broadcast or table-backed layer, depending on size. ``initializer`` maps feature indices to weights."""
    if is_broadcastable(
        examples.inputs, examples.inputs * initializer(np.arange(1)).nbytes
    ):
        return BroadcastLayer(examples, initializer(np.arange(examples.inputs)))

    @F.arrow_udf("array<float>")
    def init_weights(features: pa.Array) -> pa.Array:
        return to_vectors(initializer(features.to_numpy()))

    rows = (
        examples.frame.sparkSession.range(examples.inputs)
        .toDF("feature")
        .withColumn("values", init_weights("feature"))
    )
    shard_features = examples.frame.selectExpr(
        "shard", "explode(CAST(active AS array<long>))"
    ).toDF("shard", "feature")
    return TableLayer(
        examples, materialize(rows), materialize(shard_features.distinct())
    )
