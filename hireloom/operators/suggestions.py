"""Suggest the highest-scoring target positions for each resume using a saved match network."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.functions.arrays import to_matrix
from hireloom.functions.network import predict_from_partial_sums
from hireloom.functions.resumes import distinct_resume_skills, required_skills
from hireloom.functions.scoring import level
from hireloom.functions.text import digest
from hireloom.operators.inference import build_input_names, load_network
from hireloom.operators.joins import skew_aware_join
from hireloom.operators.ranking import top_k_per_group
from hireloom.operators.search import order_by_score_desc
from hireloom.operators.tiles import TileLimits, materialize_salted, tile_cross_join
from hireloom.runtime import run_concurrently

_POSITION = ("job_position_name", "skills_required")
_SIDES = TileLimits(256, 8192)
_PAIRS_AT_ONCE = 2048
_FOUND = "profile binary, job_position_name string, skills_required string, predicted_score double"


def suggest_positions(resumes: DataFrame, weights: DataFrame, k: int = 10) -> DataFrame:
    """Return each resume's top-k among all target positions in ``resumes``, flagging the resume's own target.

    The first layer is the sum of a term for the resume's skills and a term for the required skills, so each term is
    computed once per distinct skill set. There is no score bound to prune pairs with, so the remaining layers run on
    all pairs, in tiles that emit only their top-k pairs per profile.
    """
    first_layer, weight_matrices, biases = load_network(weights)
    candidates = resumes.select(
        "candidate_id",
        F.struct(*_POSITION).alias("own"),
        F.sort_array(distinct_resume_skills()).alias("held"),
    ).withColumn("profile", digest("held"))
    positions = (
        resumes.filter("job_position_name IS NOT NULL").select(*_POSITION).distinct()
    )
    # Positions with the same required skills get the same score, so only the first k in tiebreak order can rank.
    positions_with_skills = positions.withColumn(
        "required", F.sort_array(required_skills())
    )
    eligible_positions = top_k_per_group(
        positions_with_skills, ["required"], [*map(F.asc_nulls_last, _POSITION)], k
    ).drop("rank")

    def make_partial_sums_job(df: DataFrame, side: str):
        return lambda: materialize_salted(
            first_layer.summed(df, build_input_names(side, F.col(side)), "sums").drop(
                side
            )
        )

    def compute_tile_top_k(
        tile_profiles: pa.Table, tile_positions: pa.Table
    ) -> Iterator[pa.Table]:
        tile_positions = tile_positions.sort_by(
            [(name, "ascending") for name in _POSITION]
        )
        profile_sums = to_matrix(tile_profiles["sums"])
        position_sums = to_matrix(tile_positions["sums"])
        top_indices = []
        top_scores = []
        for batch in np.array_split(
            profile_sums,
            min(
                len(profile_sums),
                len(profile_sums) * len(position_sums) // _PAIRS_AT_ONCE + 1,
            ),
        ):
            predictions = predict_from_partial_sums(
                batch, position_sums, weight_matrices, biases
            )
            top_indices.append(
                np.argsort(-level(predictions), axis=1, kind="stable")[:, :k].copy()
            )
            top_scores.append(np.take_along_axis(predictions, top_indices[-1], axis=1))
        top_positions = tile_positions.select(_POSITION).take(
            np.vstack(top_indices).ravel()
        )
        profile_keys = tile_profiles["profile"].take(
            np.repeat(np.arange(len(profile_sums)), min(k, len(position_sums)))
        )
        yield top_positions.add_column(0, "profile", profile_keys).append_column(
            "predicted_score", [np.vstack(top_scores).ravel()]
        )

    jobs = make_partial_sums_job(
        candidates.select("profile", "held").distinct(), "held"
    ), make_partial_sums_job(eligible_positions, "required")
    partial_results = tile_cross_join(
        *run_concurrently(resumes.sparkSession, *jobs), _SIDES
    ).apply(compute_tile_top_k, _FOUND)
    suggestions = top_k_per_group(
        partial_results,
        ["profile"],
        order_by_score_desc("predicted_score", _POSITION),
        k,
    )
    is_own_target = F.struct(*_POSITION) == F.col("own")
    return skew_aware_join(candidates.drop("held"), suggestions, ["profile"]).select(
        "candidate_id",
        "rank",
        *_POSITION,
        "predicted_score",
        is_own_target.alias("is_own_target")
    )
