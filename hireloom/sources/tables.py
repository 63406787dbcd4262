"""Batch and streaming readers for the standard Parquet tables."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hireloom.schemas import TABLE_SCHEMAS
from hireloom.sources.files import (
    read_posting_json,
    read_resume_json,
    with_candidate_ids,
)
from hireloom.sources.output import OutputTable

_JSON_SUFFIXES = (".json", ".jsonl")


def get_table_path(data_dir: str, name: str) -> str:
    """Return a table's path under ``data_dir``, which may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, using its declared schema if it has one."""
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )
    return reader.parquet(get_table_path(data_dir, name))


def open_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of a Parquet or JSON ``OutputTable``, falling back to plain Parquet files."""
    output_table = OutputTable.found_at(spark, path)
    return output_table.read() if output_table else spark.read.parquet(path)


def read_postings(spark: SparkSession, path: str) -> DataFrame:
    """Read postings or hits from a table, a crawl's output, or .json/.jsonl files."""
    return (
        read_posting_json(spark, path)
        if path.endswith(_JSON_SUFFIXES)
        else open_table(spark, path)
    )


def read_resumes(spark: SparkSession, path: str) -> DataFrame:
    """Read resumes from a table, a conversion's output, or .json/.jsonl files, adding ``candidate_id`` if missing."""
    if path.endswith(_JSON_SUFFIXES):
        return read_resume_json(spark, path)
    return with_candidate_ids(open_table(spark, path))


def read_landed_files(spark: SparkSession, data_dir: str, *kinds: str) -> DataFrame:
    """Read the ``landed_files`` table, filtered to the given kinds."""
    return read_table(spark, data_dir, "landed_files").filter(
        F.col("kind").isin(*kinds)
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files at ``path`` as a stream, oldest first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a single-file path but accepts a glob pattern that matches it.
    return reader.parquet(re.sub(r"\.parquet$", "[.]parquet", path))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream using its declared schema."""
    return stream_files(spark, get_table_path(data_dir, name), TABLE_SCHEMAS[name])
