"""Agreement metrics between the recommender's text scores and the labelled match scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.functions.resumes import has_finite_score
from hireloom.functions.scoring import LEVELS_PER_UNIT
from hireloom.functions.text import digest
from hireloom.functions.vectors import cosine_similarity
from hireloom.operators.candidates import (
    MIN_SCORE,
    select_candidate_texts,
    embed_candidate_texts,
)
from hireloom.operators.joins import skew_aware_join
from hireloom.operators.matching import Matcher
from hireloom.operators.numbering import with_running_total
from hireloom.runtime import materialize


def _score_against_target_position(
    resumes_df: DataFrame, matcher: Matcher
) -> DataFrame:
    """Compute each labelled resume's text score, in millionths, against its target position's responsibilities."""
    texts_df = select_candidate_texts(
        resumes_df.filter(has_finite_score()), "job_position_name", "matched_score"
    )
    objective_sim, skills_sim = (
        cosine_similarity("responsibilities_embedding", f"{field}_embedding")
        for field in ("objective", "skills")
    )
    weights = matcher.weights
    score = (
        weights.description + weights.responsibilities
    ) * objective_sim + weights.skills * skills_sim
    return embed_candidate_texts(texts_df, matcher.encoder).select(
        "job_position_name",
        "matched_score",
        F.rint(score * LEVELS_PER_UNIT).cast("long").alias("text_score"),
    )


def _ranks(df: DataFrame, value_col: str) -> DataFrame:
    """Compute the average rank of each distinct value within its group."""
    running_totals_df = with_running_total(
        df.groupBy("group", value_col).count(), "group", [value_col], "count", "through"
    )
    return running_totals_df.selectExpr(
        "group", value_col, f"through - (count - 1) / 2 AS {value_col}_rank"
    )


def score_agreement(
    resumes_df: DataFrame, matcher: Matcher, min_score: float = MIN_SCORE
) -> DataFrame:
    """Measure rank agreement between text scores and labels, per target position and overall.

    ``auc`` is the probability that a resume labelled above ``min_score`` outscores one that is not, with ties counting
    half, and ``rank_correlation`` is Spearman's. Both are computed from ranks, which avoids pairwise comparisons.
    """
    scopes_sql = "stack(2, 'position', job_position_name, 'all', NULL) AS (scope, job_position_name)"
    scored_df = materialize(
        _score_against_target_position(resumes_df, matcher)
    ).selectExpr(scopes_sql, "matched_score", "text_score")
    ranked_df = keyed_df = scored_df.withColumn(
        "group", digest("scope", "job_position_name")
    )
    for value_col in ("text_score", "matched_score"):
        ranked_df = skew_aware_join(
            ranked_df, _ranks(keyed_df, value_col), ["group", value_col]
        )
    is_strong = F.col("matched_score") > min_score
    rank = F.col("text_score_rank")
    label_rank = "matched_score_rank"
    mean_rank_diff = F.avg(F.when(is_strong, rank)) - F.avg(F.when(~is_strong, rank))
    correlation = F.try_divide(
        F.covar_pop(rank, label_rank), F.stddev_pop(rank) * F.stddev_pop(label_rank)
    )
    return (
        ranked_df.unionByName(
            resumes_df.sparkSession.sql("SELECT 'all' AS scope"),
            allowMissingColumns=True,
        )
        .groupBy("scope", "job_position_name")
        .agg(
            F.count(rank).alias("n"),
            F.count_if(is_strong).alias("strong"),
            (0.5 + F.try_divide(mean_rank_diff, F.count(rank))).alias("auc"),
            correlation.alias("rank_correlation"),
        )
    )
