"""Single-pass summary statistics for the whole feed, built from mergeable counts and sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.functions.resumes import score_or_null
from hireloom.functions.text import words
from hireloom.runtime import materialize_with_metrics

# Pre-aggregate sketches in this many groups of partitions, so that no task receives a sketch from every partition.
_MERGE_GROUPS = 512


def estimate_distinct_by_location(
    hits: DataFrame, precision_bits: int = 15
) -> DataFrame:
    """Count hits and estimate distinct postings and companies, per location and overall (null location).

    The overall row merges the per-location HyperLogLog sketches, so the feed is read once. With 15 bits the
    standard error is about 0.6%.
    """
    location_sketches = (
        hits.withColumn("group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("location", "group")
        .agg(
            F.expr("count(1) AS hits"),
            F.hll_sketch_agg(F.expr("nullif(id, 0)"), precision_bits).alias("postings"),
            F.hll_sketch_agg(F.expr("nullif(company, '')"), precision_bits).alias(
                "companies"
            ),
        )
        .groupBy("location")
        .agg(
            F.sum("hits").alias("hits"),
            *(F.hll_union_agg(name).alias(name) for name in ("postings", "companies"))
        )
    )
    overall_sketches = location_sketches.selectExpr(
        "string(NULL) AS location",
        "coalesce(sum(hits), 0) AS hits",
        "hll_union_agg(postings) AS postings",
        "hll_union_agg(companies) AS companies",
    )
    return location_sketches.unionByName(overall_sketches).withColumns(
        {name: F.hll_sketch_estimate(name) for name in ("postings", "companies")}
    )


def find_frequent_title_words(hits: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the title words that make up at least ``min_share`` of all words, with their counts.

    Counts are partially aggregated within each partition and then shuffled by word. This shuffles little more than a
    frequent-items sketch would, avoids a single-task final merge, and gives exact counts.
    """
    word_counts = (
        hits.select(F.explode(words("title")).alias("word")).groupBy("word").count()
    )
    counts, metrics = materialize_with_metrics(
        word_counts, words=F.expr("coalesce(sum(count), 0)")
    )
    # Lower the threshold slightly so that floating-point error does not drop a word that is exactly on it.
    return counts.filter(
        F.col("count") >= metrics["words"] * min_share * (1 - 1e-12)
    ).toDF("word", "estimated_count")


def estimate_score_quantiles(resumes: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate the median and 90th percentile of the match label per target position.

    The relative rank error is at most 1 / ``accuracy``.
    """
    return (
        resumes.filter(score_or_null().isNotNull())
        .groupBy("job_position_name")
        .agg(
            F.expr("count(1) AS n"),
            F.percentile_approx("matched_score", [0.5, 0.9], accuracy).alias(
                "quantiles"
            ),
        )
        .selectExpr(
            "job_position_name", "n", "quantiles[0] AS p50", "quantiles[1] AS p90"
        )
    )
