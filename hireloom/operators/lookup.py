"""Embedding lookup with sum pooling, shared by the token encoder and the network's first layer."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.functions.arrays import sum_rows_by_name, to_matrix, to_vectors
from hireloom.operators.joins import skew_aware_join
from hireloom.runtime import collect_if_small


class VectorLookup:
    """A lookup table from ``name`` to ``vector``, broadcast if it is small enough and joined otherwise.

    Both strategies sum in double precision.
    """

    def __init__(self, table: DataFrame):
        self._table = table
        self._shared = None
        arrow_table = collect_if_small(table)
        if arrow_table is not None:
            if not len(arrow_table):
                raise ValueError("The table of vectors is empty.")
            names_and_vectors = (
                arrow_table["name"].combine_chunks(),
                to_matrix(arrow_table["vector"]),
            )
            self._shared = table.sparkSession.sparkContext.broadcast(names_and_vectors)

    def in_tasks(self) -> Callable[[pa.ListArray], np.ndarray] | None:
        """Return an executor-side function that sums vectors per name list, or ``None`` if the table must be joined."""
        broadcast_table = self._shared
        return (
            None
            if broadcast_table is None
            else lambda name_lists: sum_rows_by_name(name_lists, *broadcast_table.value)
        )

    def summed(self, df: DataFrame, names: Column, output_col: str) -> DataFrame:
        """Add the sum of the vectors for ``names`` as ``output_col``, via broadcast or join depending on table size."""
        sum_vectors = self.in_tasks()
        if sum_vectors is None:
            return self.joined(df, names, output_col)

        @F.arrow_udf("array<double>")
        def sum_vectors_udf(name_lists: pa.Array) -> pa.Array:
            return to_vectors(sum_vectors(name_lists))

        return df.withColumn(output_col, sum_vectors_udf(names))

    def joined(self, df: DataFrame, names: Column, output_col: str) -> DataFrame:
        """Add the sum of the vectors for ``names`` as ``output_col`` via a join. Identical lists are summed once."""
        vector_size = self._table.select(F.array_size("vector")).first()[0]
        keyed_df = df.withColumn("_names", names).withColumn(
            "_bag", F.expr("unhex(sha2(to_json(_names), 256))")
        )
        vector_sums = (
            keyed_df.select("_bag", "_names")
            .dropDuplicates(["_bag"])
            .selectExpr("_bag", "explode(_names) AS name")
            .join(self._table, "name")
            .groupBy("_bag")
            .agg(
                F.expr(
                    f"array({', '.join(f'sum(vector[{i}])' for i in range(vector_size))}) AS _sum"
                )
            )
        )
        return (
            skew_aware_join(keyed_df.drop("_names"), vector_sums, ["_bag"], "left")
            .withColumn(
                output_col, F.expr(f"coalesce(_sum, array_repeat(0D, {vector_size}))")
            )
            .drop("_bag", "_sum")
        )
