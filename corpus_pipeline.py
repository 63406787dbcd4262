"""Corpus pipeline: quality filtering, boilerplate removal, near-deduplication, decontamination and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the
directory of the documents, labels and benchmark tables. All stages but the last preserve their input columns,
including extra ones, and every stage accepts an empty DataFrame.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.llm.decontamination import find_benchmark_overlaps
from hireloom.llm.line_dedup import drop_site_boilerplate
from hireloom.llm.quality import rank_quality
from hireloom.llm.queries import quality_training_labels, load_standard_codec
from hireloom.llm.simhash import drop_near_duplicates
from hireloom.operators.joins import get_unique_column_name
from hireloom.runtime import broadcast_if_small, scratch_path, spread
from hireloom.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def _with_small_arrow_batches(stage: Stage) -> Stage:
    """Lower the session's Arrow batch size from this stage onward, unless it is already configured.

    Spark's default is 64 MB, and each task holds several copies of a batch outside the JVM heap.
    """

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        if spark.conf.get(_BATCH_SETTING, None) is None:
            spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
        return stage(spark, docs, sf_dir)

    return wrapper


@_with_small_arrow_batches
def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality model. Null text is scored as empty; duplicates get the same result."""
    return docs.filter(
        rank_quality(docs, quality_training_labels(spark, sf_dir)).model.accepts("text")
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines, drop boilerplate-only documents and update ``n_chars``.

    Duplicate pages count once, so a heavily duplicated text reaches the next stage, which keeps one copy.
    Text that was already null or blank passes through unchanged.
    """
    count_col = get_unique_column_name(docs, "dropped_lines")
    cleaned_df = drop_site_boilerplate(docs, count_column=count_col, count_copies=False)
    is_modified = F.col(count_col) > 0
    return (
        cleaned_df.filter(~is_modified | F.col("text").rlike(r"\S"))
        .withColumn(
            "n_chars", F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
        )
        .drop(count_col)
    )


@_with_small_arrow_batches
def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash group, keeping the row with the smallest doc_id. Null and blank texts form one group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


@_with_small_arrow_batches
def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop all rows of any doc_id that shares a passage with the benchmark. Null and empty texts are kept."""
    leaked_ids = find_benchmark_overlaps(
        docs, read_table(spark, sf_dir, "benchmark")
    ).select(F.col("doc_id").alias("leak"))
    leaked_ids = broadcast_if_small(leaked_ids.distinct())
    return docs.join(
        leaked_ids, docs["doc_id"].eqNullSafe(leaked_ids["leak"]), "left_anti"
    )


@_with_small_arrow_batches
def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one (doc_id, n_tokens, ids, decoded) row per document. Null or blank text has no tokens."""
    encoded_df = docs.select(
        "doc_id", load_standard_codec(spark).round_trip("text").alias("coded")
    )
    return encoded_df.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        "coded.ids",
        "coded.decoded",
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared scratch directory."""
    scratch_dir = scratch_path(spark, "corpus")
    docs = spread(read_table(spark, sf_dir, "documents"))
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{scratch_dir}/{name}")
    return docs
