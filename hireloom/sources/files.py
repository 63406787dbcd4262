"""Readers for raw JSON files and whole-file deliveries."""

import logging
import re
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hireloom.functions.csv_text import normalize_field_names
from hireloom.functions.json_text import parse_json_strict
from hireloom.functions.text import BYTE_ORDER_MARK, whole_number
from hireloom.runtime import materialize, spread
from hireloom.schemas import POSTING_FIELDS, TABLE_SCHEMAS, STRING, build_struct

log = logging.getLogger(__name__)


def _detect_json_layouts(spark: SparkSession, path: str) -> dict[bool, list[str]]:
    """Group files by their ``multiLine`` setting: False for JSON Lines, True for a single JSON document."""

    def check_json_by_file(text_df: DataFrame) -> dict[str, bool]:
        is_json = parse_json_strict(
            F.ltrim("value", F.lit(BYTE_ORDER_MARK)), "string"
        ).isNotNull()
        validity_df = (
            text_df.filter(F.col("value").rlike(r"\S"))
            .groupBy("_metadata.file_path")
            .agg(F.bool_and(is_json))
        )
        # Spark readers treat paths as glob patterns, not URLs, so decode them and escape glob characters.
        return {
            re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(file)): is_valid
            for file, is_valid in sorted(validity_df.collect())
        }

    layouts = {}
    for file, is_json_lines in check_json_by_file(spark.read.text(path)).items():
        layouts.setdefault(not is_json_lines, []).append(file)
    for file, is_valid in (
        check_json_by_file(spark.read.text(layouts[True], wholetext=True)).items()
        if True in layouts
        else ()
    ):
        if not is_valid:
            raise ValueError(f"{file} is neither JSON Lines nor one whole JSON value.")
    return layouts


def _read_json(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read all records from files that each contain a JSON array or JSON Lines.

    Spark reads only the first value of a line or file and silently drops the rest, so each file's layout
    is detected first.
    """
    layouts = _detect_json_layouts(spark, path) or {False: [path]}
    dfs = [
        spark.read.json(files, schema, multiLine=is_multiline, mode="FAILFAST")
        for is_multiline, files in layouts.items()
    ]
    return spread(reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs))


def read_posting_json(spark: SparkSession, path: str) -> DataFrame:
    """Read the ten posting fields from JSON arrays or JSON Lines. Malformed files raise; invalid IDs become null."""
    records_df = _read_json(
        spark, path, build_struct(**dict.fromkeys(POSTING_FIELDS, STRING))
    )
    return records_df.withColumn("id", whole_number(F.col("id")))


def with_candidate_ids(resumes: DataFrame) -> DataFrame:
    """Ensure resumes have a ``candidate_id``, using the existing column, then ``row_no``, then a generated ID.

    Generated IDs are nondeterministic, so those rows are materialized to keep the IDs stable.
    """
    for id_column in ("candidate_id", "row_no"):
        if id_column in resumes.columns:
            return resumes.withColumn("candidate_id", F.col(id_column).cast("long"))
    return materialize(
        resumes.withColumn("candidate_id", F.monotonically_increasing_id())
    )


def read_resume_json(spark: SparkSession, path: str) -> DataFrame:
    """Read nested resumes from JSON arrays or JSON Lines with an inferred schema, normalized column names and IDs."""
    records_df = _read_json(spark, path)
    return with_candidate_ids(
        records_df.toDF(*normalize_field_names(records_df.columns))
    )


def read_landed_files(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read each delivered file as one row with its full content, so that files can be validated independently.

    ``file_id`` increases with modification time and is stable across reads, regardless of which other files
    are present. A missing path returns an empty DataFrame.
    """
    try:
        files_df = spark.read.format("binaryFile").load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        log.warning("No files at %s.", path)
        return spark.createDataFrame([], TABLE_SCHEMAS["landed_files"])
    return files_df.select(
        F.expr(
            "shiftleft(unix_millis(modificationTime), 21) + pmod(xxhash64(path), shiftleft(1, 21)) AS file_id"
        ),
        F.lit(kind).alias("kind"),
        F.col("path").alias("file_name"),
        F.expr(
            "convert_timezone('UTC', CAST(modificationTime AS timestamp_ntz)) AS landed_at"
        ),
        F.expr("make_valid_utf8(string(content)) AS content"),
    )
