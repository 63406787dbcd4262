"""Skill vocabularies, multi-hot features and deterministic splits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.functions.resumes import (
    distinct_resume_skills,
    score_or_null,
    required_skills,
)
from hireloom.operators.numbering import add_row_numbers, deterministic_uniform
from hireloom.runtime import CountedFrame, broadcast_if_small

TEST_FRACTION = 0.25


def _select_term_lists(resumes: DataFrame, *extra_cols: Column) -> DataFrame:
    term_lists = F.stack(
        F.lit(2),
        F.lit("held"),
        distinct_resume_skills(),
        F.lit("required"),
        required_skills(),
    )
    return resumes.select(
        "candidate_id", *extra_cols, term_lists.alias("side", "terms")
    )


def explode_skill_terms(resumes: DataFrame) -> DataFrame:
    """Return one row per resume, ``side`` ('held' or 'required') and distinct ``term``, with its index as ``place``."""
    return _select_term_lists(resumes).selectExpr(
        "candidate_id", "side", "posexplode(terms) AS (place, term)"
    )


def build_vocabulary(resumes: DataFrame) -> CountedFrame:
    """Assign a ``feature`` index to each (``side``, ``term``): held terms first, each side by first appearance."""
    # Pack the sort key into a decimal rather than a struct so that min() can use a hash aggregate.
    first_seen = F.expr(
        f"min(CAST(candidate_id AS decimal(19)) * {2**31}BD + place) AS first_seen"
    )
    terms = explode_skill_terms(resumes).groupBy("side", "term").agg(first_seen)
    numbered = add_row_numbers(terms, ["side", "first_seen"], "feature")
    return CountedFrame(
        numbered.frame.selectExpr("side", "term", "int(feature) AS feature"),
        numbered.rows,
    )


def index_terms_by_side(vocabulary: CountedFrame) -> DataFrame:
    """Return the vocabulary with a zero-based ``term_index`` within each side."""
    side_offsets = vocabulary.frame.groupBy("side").agg(F.min("feature").alias("start"))
    return vocabulary.frame.join(F.broadcast(side_offsets), "side").selectExpr(
        "side", "term", "feature - start AS term_index"
    )


def multi_hot_encode(resumes: DataFrame, vocabulary: CountedFrame) -> DataFrame:
    """Encode each resume as a sorted array of ``active`` feature indices, with its ``label``."""
    return (
        _select_term_lists(resumes, score_or_null().alias("label"))
        .selectExpr("candidate_id", "label", "side", "explode_outer(terms) AS term")
        .join(broadcast_if_small(vocabulary.frame), ["side", "term"], "left")
        .groupBy("candidate_id", "label")
        .agg(F.expr("sort_array(collect_list(feature)) AS active"))
        .selectExpr(
            "candidate_id", f"int({vocabulary.rows}) AS num_features", "active", "label"
        )
    )


def assign_split(test_fraction: float = TEST_FRACTION, seed: int = 0) -> Column:
    """Deterministically assign about ``test_fraction`` of the candidate ids to 'test' and the rest to 'train'."""
    return F.when(
        deterministic_uniform(["candidate_id"], "split", seed) < test_fraction, "test"
    ).otherwise("train")


def assign_fold(num_folds: int, seed: int = 0) -> Column:
    """Deterministically assign each candidate id to a fold from 0 to ``num_folds`` - 1."""
    return (deterministic_uniform(["candidate_id"], "fold", seed) * num_folds).cast(
        "int"
    )
