"""Deduplication and ingestion metrics for search hits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.operators.ranking import deduplicate_by_key
from hireloom.schemas import POSTING_FIELDS

# The feed sends null or 0 for a posting without an id. Negative ids are valid.
VALID_ID_PREDICATE = "(id IS NOT NULL AND id != 0)"


def get_new_postings(
    hits: DataFrame, stored: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Return the first hit, by the ``order_by`` columns, for each valid id that is not already in ``stored``."""
    return deduplicate_by_key(hits.filter(VALID_ID_PREDICATE), "id", order_by).join(
        stored.select("id"), "id", "left_anti"
    )


def count_posting_versions(hits: DataFrame) -> DataFrame:
    """Count the ``hits`` for each distinct combination of the ten posting fields."""
    return hits.groupBy(*POSTING_FIELDS).agg(F.expr("count(1) AS hits"))


def get_earliest_hits(hits: DataFrame, limit: int = 1000) -> DataFrame:
    """Return the first ``limit`` hits in arrival order, as a deterministic input for a trial run.

    The cutoff ``hit_id`` is computed from that column alone, so the full-row scan can skip later hits.
    """
    max_hit_id = (
        hits.select("hit_id")
        .orderBy("hit_id")
        .limit(limit)
        .agg(F.max("hit_id"))
        .first()[0]
    )
    return (
        hits.filter(F.col("hit_id") <= max_hit_id)
        .select("hit_id", *POSTING_FIELDS)
        .orderBy("hit_id")
        .limit(limit)
    )


def count_batch_outcomes(
    hits: DataFrame, stored: DataFrame, inserted: DataFrame
) -> DataFrame:
    """Count the hits in each batch by outcome: invalid id, already in ``stored``, duplicate or ``inserted``."""
    hit_counts = hits.groupBy("batch_id", "id").count()
    stored_ids = stored.selectExpr("id", "true AS known")
    # Aggregate before joining to avoid skew: a hot id is reduced to one row per batch.
    received_counts = hit_counts.join(stored_ids, "id", "left").selectExpr(
        "batch_id",
        "count AS hits",
        f"IF({VALID_ID_PREDICATE}, 0, count) AS invalid_id",
        f"IF({VALID_ID_PREDICATE} AND known, count, 0) AS already_stored",
        "0L AS inserted",
    )
    return (
        received_counts.unionByName(
            inserted.selectExpr("batch_id", "1L AS inserted"), allowMissingColumns=True
        )
        .groupBy("batch_id")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("hits", "invalid_id", "already_stored", "inserted")
            )
        )
        .withColumn("repeated", F.expr("hits - invalid_id - already_stored - inserted"))
        .select(
            "batch_id", "hits", "invalid_id", "already_stored", "repeated", "inserted"
        )
    )


def daily_hits(hits: DataFrame) -> DataFrame:
    """Count hits and invalid ids per UTC day and location. Accepts a batch or streaming DataFrame."""
    return hits.groupBy(F.expr("date(fetched_at) AS fetch_day"), "location").agg(
        F.expr("count(1) AS hits"),
        F.expr(f"count_if(NOT {VALID_ID_PREDICATE}) AS invalid_ids"),
    )
