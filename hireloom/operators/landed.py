"""Parse raw landed files into records.

Each ``parse_*`` function replaces a file's ``content`` with its ``records`` and a ``status`` of 'ok',
'missing' or 'malformed'. A file is accepted or rejected as a whole, and a bad file never fails the job.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hireloom.functions.csv_text import (
    INDEX_COLUMN,
    INDEX_HEADERS,
    parse_csv_rows,
    normalize_header_column,
    repair_header,
)
from hireloom.functions.evaluation import let, once
from hireloom.functions.json_records import count_scalars, parse_json_records
from hireloom.functions.json_text import has_null, parse_json_strict, quote_fractions
from hireloom.functions.text import (
    MISSING_TOKENS,
    missing_as_null,
    to_sql_literals,
    whole_number,
)
from hireloom.schemas import POSTING_FIELDS, RESUME_SCHEMA

RECORD_ORDER = ("file_id", "record_no")


def _with_records(files: DataFrame, records: Column) -> DataFrame:
    status_sql = "CASE WHEN absent THEN 'missing' WHEN records IS NULL THEN 'malformed' ELSE 'ok' END AS status"
    metadata_cols = [name for name in files.columns if name != "content"]
    parsed_files = files.select(
        *metadata_cols,
        F.isnull("content").alias("absent"),
        once(records).alias("records"),
    )
    return parsed_files.selectExpr(*metadata_cols, status_sql, "records")


def explode_file_records(parsed_files: DataFrame) -> DataFrame:
    """Explode parsed JSON files into one row per record, with its file metadata and position in the file."""
    file_cols = [name for name in parsed_files.columns if name.startswith("file_")]
    records = parsed_files.selectExpr(
        *file_cols, "posexplode(records) AS (record_no, record)"
    )
    return records.select(*file_cols, "record_no", "record.*")


def _parse_json_string_fields(content: Column, fields: Sequence[str]) -> Column:
    """Parse a JSON array of objects, reading ``fields`` as strings so that one bad id does not invalidate the file."""
    objects = parse_json_strict(
        content, f"array<struct<{', '.join(f'{name}: string' for name in fields)}>>"
    )
    return let(objects, lambda records: F.when(~has_null(records), records))


def parse_posting_files(files: DataFrame) -> DataFrame:
    """Parse JSON posting files using the ten posting fields as the schema."""
    return _with_records(
        files,
        _parse_json_string_fields(quote_fractions(F.col("content")), POSTING_FIELDS),
    )


def extract_posting_records(parsed_files: DataFrame) -> DataFrame:
    """Extract typed postings from parsed files. An id that is not a 64-bit integer becomes null."""
    return explode_file_records(parsed_files).withColumn(
        "id", whole_number(F.col("id"))
    )


def validate_posting_files(files: DataFrame) -> DataFrame:
    """Return each posting file's status, record count and number of records with a valid id."""
    valid_records = F.filter("records", lambda record: whole_number(record["id"]) != 0)
    return _with_records(
        files, _parse_json_string_fields(F.col("content"), ["id"])
    ).select(
        "file_id",
        "file_name",
        "status",
        F.zeroifnull(F.array_size("records")).cast("long").alias("records"),
        F.zeroifnull(F.array_size(valid_records)).cast("long").alias("valid_ids"),
    )


def parse_resume_files(
    files: DataFrame, fields: Sequence[str] = tuple(RESUME_SCHEMA.names)
) -> DataFrame:
    """Parse nested resume files without a schema, repair their keys and cast ``fields`` to their declared types."""
    return _with_records(
        files,
        parse_json_records(
            "content", StructType([RESUME_SCHEMA[name] for name in fields])
        ),
    )


def infer_json_paths(files: DataFrame) -> DataFrame:
    """Return every scalar path in the JSON files with its narrowest common type and value count."""
    common_type_sql = """
        CASE WHEN min(data_type) = max(data_type) THEN min(data_type)
             WHEN every(data_type IN ('bigint', 'double')) THEN 'double'
             ELSE 'string' END AS data_type"""
    return (
        files.select("content")
        .mapInArrow(count_scalars, "path string, data_type string, value_count long")
        .groupBy("path")
        .agg(F.expr(common_type_sql), F.sum("value_count").alias("value_count"))
    )


def parse_csv_files(files: DataFrame) -> DataFrame:
    """Parse each CSV file into a ``header`` and ``records``, with each row as an array of cells."""
    return _with_records(files, parse_csv_rows(F.col("content"))).withColumns(
        {
            "header": F.get("records", 0),
            "records": F.expr("slice(records, 2, array_size(records))"),
        }
    )


def _explode_csv_records(parsed_files: DataFrame, column_names: Column) -> DataFrame:
    files_with_names = parsed_files.select(
        "file_id", "records", once(column_names).alias("names")
    )
    return files_with_names.selectExpr(
        "file_id", "names", "posexplode(records) AS (record_no, cells)"
    )


def explode_csv_cells(parsed_files: DataFrame) -> DataFrame:
    """Explode parsed CSV files into one row per cell, dropping the index column and nulling missing-value tokens."""
    return (
        _explode_csv_records(parsed_files, repair_header(F.col("header")))
        .selectExpr(
            *RECORD_ORDER, "cells", "posexplode(names) AS (column_no, column_name)"
        )
        .filter(f"column_name NOT IN ({to_sql_literals(INDEX_HEADERS)})")
        .withColumn("value", F.get("cells", "column_no"))
        .select(*RECORD_ORDER, "column_no", "column_name", missing_as_null("value"))
    )


def build_csv_table(parsed_files: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return one row per record of the parsed CSV files, with a string column for each of ``fields``.

    Files may reorder or omit columns. Unexpected columns are kept in the ``other_columns`` map,
    so that schema drift in one file cannot change the output schema.
    """
    field_exprs = [
        f"get(cells, int(array_position(names, '{name}')) - 1) AS {name}"
        for name in fields
    ]
    other_names_sql = (
        f"array_except(names, array({to_sql_literals([INDEX_COLUMN, *fields])}))"
    )
    other_cells_sql = f"""
        transform(
            transform(other_names, name -> get(cells, int(array_position(names, name)) - 1)),
            cell -> IF(cell IN ({to_sql_literals(MISSING_TOKENS)}), NULL, cell))"""
    return (
        _explode_csv_records(parsed_files, normalize_header_column(F.col("header")))
        .withColumn("other_names", F.expr(other_names_sql))
        .selectExpr(
            *RECORD_ORDER,
            *field_exprs,
            f"map_from_arrays(other_names, {other_cells_sql}) AS other_columns",
        )
    )
