"""Bounded sampling of labelled texts for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.operators.numbering import deterministic_uniform
from hireloom.runtime import broadcast_if_small


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return rows (doc_id, text, positive) for a deterministic sample of at most ``max_examples`` labelled ids.

    Labels other than 0 and 1 are ignored, and an id with both counts as 1. The sample is taken from the labels,
    so the sampled ids can be broadcast to avoid shuffling the texts.
    """
    valid_labels = labels.filter(F.col(label_col).isin(0, 1))
    num_ids = valid_labels.agg(F.approx_count_distinct("doc_id")).first()[0]
    sample_key = deterministic_uniform(["doc_id"], "examples")
    # Only the smallest sample keys can fall within the limit, so prefilter to bound the number of rows sorted.
    sampled_labels = (
        valid_labels.filter(sample_key * num_ids < 2 * max_examples + 100)
        .groupBy("doc_id")
        .agg(F.max(F.col(label_col) == 1).alias("positive"))
        .orderBy(sample_key, "doc_id")
        .limit(max_examples)
    )
    return docs.select("doc_id", "text").join(
        broadcast_if_small(sampled_labels), "doc_id"
    )
