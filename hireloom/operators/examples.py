"""Build sharded training examples from labelled resumes."""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.functions.resumes import has_finite_score
from hireloom.operators.features import multi_hot_encode, assign_split
from hireloom.operators.numbering import deterministic_uniform
from hireloom.runtime import CountedFrame, materialize_with_metrics


@dataclass(frozen=True)
class TrainingSettings:
    """Network architecture and training hyperparameters.

    ``batch_rows`` is the number of examples per training step. ``shards`` is the minimum shard count. It is
    raised as needed to keep each shard at about ``shard_rows`` rows, since a task loads its whole shard into memory.
    """

    hidden: tuple[int, ...] = (64, 32, 16, 8)
    learning_rate: float = 1e-3
    epochs: int = 10
    seed: int = 0
    batch_rows: int = 32
    shards: int = 8
    shard_rows: int = 100_000


class Examples(NamedTuple):
    """Materialized examples (``active``, ``label``, ``part``, ``shard``), one shard per partition, with statistics."""

    frame: DataFrame
    inputs: int
    shards: int
    part_rows: np.ndarray
    part_label_sums: np.ndarray
    checksum: int


def build_sharded_examples(
    resumes: DataFrame,
    vocabulary: CountedFrame,
    part_col: Column,
    num_parts: int,
    settings: TrainingSettings,
) -> Examples:
    """Materialize labelled resumes as examples, with ``part_col`` mapping each candidate id to a split or fold.

    Shards are assigned by candidate id, so training results do not depend on the cluster.
    """
    labelled = resumes.filter(has_finite_score())
    num_shards = max(settings.shards, math.ceil(labelled.count() / settings.shard_rows))
    shard_col = (
        deterministic_uniform(["candidate_id"], "shard", settings.seed) * num_shards
    ).cast("int")
    examples_df, metrics = materialize_with_metrics(
        multi_hot_encode(labelled, vocabulary)
        .select(
            "candidate_id",
            "active",
            "label",
            part_col.alias("part"),
            shard_col.alias("shard"),
        )
        .repartitionById(num_shards, "shard"),
        checksum=F.expr(
            "coalesce(bit_xor(xxhash64(candidate_id, active, label, part)), 0)"
        ),
        **{f"rows_{i}": F.expr(f"count_if(part = {i})") for i in range(num_parts)},
        **{
            f"sum_{i}": F.expr(f"coalesce(sum(IF(part = {i}, label, 0)), 0)")
            for i in range(num_parts)
        },
    )
    row_counts, label_sums = (
        np.array([metrics[f"{metric}_{i}"] for i in range(num_parts)])
        for metric in ("rows", "sum")
    )
    return Examples(
        examples_df,
        vocabulary.rows,
        num_shards,
        row_counts,
        label_sums,
        metrics["checksum"],
    )


def build_train_test_examples(
    resumes: DataFrame, vocabulary: CountedFrame, settings: TrainingSettings
) -> Examples:
    """Build examples with the training split as part 0 and the test split as part 1."""
    return build_sharded_examples(
        resumes,
        vocabulary,
        (assign_split(seed=settings.seed) == "test").cast("int"),
        2,
        settings,
    )
