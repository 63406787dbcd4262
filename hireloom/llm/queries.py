"""Queries that apply the text operators to a directory of the standard tables. Each takes ``(spark, data_dir)``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.llm.bpe import BytePairCodec
from hireloom.llm.decontamination import flag_contamination
from hireloom.llm.extraction import extract_main_text
from hireloom.llm.insults import learn_insults
from hireloom.llm.language_model import score_documents
from hireloom.llm.line_dedup import drop_site_boilerplate
from hireloom.llm.quality import rank_quality
from hireloom.llm.simhash import find_near_duplicate_groups
from hireloom.llm.top_k import quantize, top_k_inner_product
from hireloom.llm.toxicity import score_toxicity
from hireloom.llm.url_filter import filter_urls
from hireloom.runtime import spread
from hireloom.sources.tables import read_table

# Crawl policy rules, as (host, path, verdict).
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
TOKENIZER_FILE = "word_bpe_49k.json"
# Held-out test fold for each model, as (num_folds, fold_index).
_QUALITY_TEST_FOLD = (3, 1)
_LANGUAGE_TEST_FOLD = (7, 2)
_TOXICITY_TEST_FOLD = (4, 2)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents"))


def _in_fold(num_folds: int, fold_index: int) -> Column:
    """Return whether a document is in the given fold of a deterministic hash split on doc_id."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold_index


def load_standard_codec(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> BytePairCodec:
    """Load the corpus tokenizer from ``tokenizer_dir``, defaulting to the TOKENIZER_DIR environment variable."""
    return BytePairCodec(
        spark,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
    )


def quality_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training labels for the quality model, excluding the test fold."""
    return read_table(spark, data_dir, "labels").filter(~_in_fold(*_QUALITY_TEST_FOLD))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score (0 to 1) and prediction. One third of the labels is held out."""
    scores_df = rank_quality(
        read_table(spark, data_dir, "documents"),
        quality_training_labels(spark, data_dir),
    ).scores
    return scores_df.select(
        "doc_id",
        _in_fold(*_QUALITY_TEST_FOLD).alias("held_out"),
        "score",
        "predicted",
        "strength",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination flag, matching items and overlapping word count."""
    return flag_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    texts_df = spread(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", extract_main_text("html").alias("text")
    )
    return texts_df.withColumn("n_chars", F.length("text").cast("long"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching policy rule and allow/block verdict."""
    rules_df = spark.createDataFrame(
        URL_RULES, "host string, path string, verdict string"
    )
    verdicts_df = filter_urls(read_table(spark, data_dir, "pages"), rules_df)
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 inner-product neighbours of every 20th vector, after flooring values to multiples of 1/64."""
    vectors_df = quantize(
        read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", scale=64
    )
    return top_k_inner_product(
        vectors_df.filter(F.col("id") % 20 == 0), vectors_df, k=20
    ).withColumnRenamed("id", "vec_id")


def boilerplate_free_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document without the lines that appear in more than 2% of the documents from its source."""
    cleaned_df = drop_site_boilerplate(read_table(spark, data_dir, "documents"))
    return cleaned_df.select(
        "doc_id",
        "source",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "dropped_lines",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under recurrent and unigram models. One seventh is held out."""
    return score_documents(
        _read_documents(spark, data_dir), _in_fold(*_LANGUAGE_TEST_FOLD)
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token IDs and decoded text."""
    tokenized_df = _read_documents(spark, data_dir).select(
        "doc_id", load_standard_codec(spark).round_trip("text").alias("coded")
    )
    return tokenized_df.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest doc_id in its connected component (Hamming distance <= 4)."""
    groups_df = find_near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score (0 to 1, flagged at >= 0.3) and worst clause. One quarter is held out."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(*_TOXICITY_TEST_FOLD)
    insults = learn_insults(
        docs_df,
        read_table(spark, data_dir, "labels").filter(~is_held_out),
        threshold=0.3,
    )
    scores_df = score_toxicity(spread(docs_df), insults, threshold=0.3)
    return scores_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        "predicted",
        "matched_clauses",
        "worst_clause",
    )
