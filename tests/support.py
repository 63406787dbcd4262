"""Test helpers for building small tables and comparing results."""

import io
import math
import re
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from hireloom.schemas import (
    FLAT_RESUME_FIELDS,
    JOB_DESCRIPTION_FIELDS,
    LONG,
    MERGED_JOB_FIELDS,
    TABLE_SCHEMAS,
    STRING,
    build_struct,
)

BASE_TIMESTAMP = datetime(2024, 3, 1, 12)

SCHEMAS = TABLE_SCHEMAS | {
    "resume_cells": build_struct(
        row_no=LONG, **dict.fromkeys(FLAT_RESUME_FIELDS, STRING)
    ),
    "merged_job_cells": build_struct(
        row_no=LONG, unnamed_0=STRING, **dict.fromkeys(MERGED_JOB_FIELDS, STRING)
    ),
    "job_description_cells": build_struct(
        row_no=LONG, unnamed_0=STRING, **dict.fromkeys(JOB_DESCRIPTION_FIELDS, STRING)
    ),
}


def make_arrow_table(table_name, records):
    """Build an Arrow table from records using the named table's schema. Omitted fields are null."""
    return pa.Table.from_pylist(list(records), to_arrow_schema(SCHEMAS[table_name]))


def table(spark, table_name, records):
    return spark.createDataFrame(
        make_arrow_table(table_name, records), SCHEMAS[table_name]
    )


def files(spark, kind, contents):
    """Build a landed_files DataFrame with the given contents and file IDs starting at 0."""
    records = [
        {
            "file_id": file_id,
            "kind": kind,
            "file_name": f"file{file_id}",
            "landed_at": BASE_TIMESTAMP,
            "content": content,
        }
        for file_id, content in enumerate(contents)
    ]
    return table(spark, "landed_files", records)


def read_records(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def records(df):
    return df.toArrow().to_pylist()


def rows(df, *columns):
    """Collect the given columns (all by default) as tuples, preserving row order."""
    return [
        tuple(record.values())
        for record in records(df.select(*columns) if columns else df)
    ]


def get_shuffled_columns(df):
    """Return the names of the shuffled columns in the physical plan, which must contain a shuffle."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\s+Input \[\d+\]: \[(.*)\]", plan.getvalue()
    )
    assert exchange_inputs
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))


def run_sql(statement, data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(statement))


def _sort_key(value):
    if isinstance(value, dict):
        return _sort_key(list(value.values()))
    if isinstance(value, (list, tuple)):
        return (1, [_sort_key(item) for item in value])
    return (
        (0, 0)
        if value is None
        else (1, round(value, 6) if isinstance(value, float) else value)
    )


def _values_equal(found, expected):
    if isinstance(found, dict) and isinstance(expected, dict):
        return list(found) == list(expected) and _values_equal(
            list(found.values()), list(expected.values())
        )
    if isinstance(found, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(found) == len(expected) and all(map(_values_equal, found, expected))
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(expected)
        )
    return found == expected


def assert_rows_equal(found, expected, ordered=False):
    """Assert that the rows are equal, comparing floats with a tolerance of 1e-9."""
    if not ordered:
        found = sorted(found, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for found_row, expected_row in zip(found, expected):
        assert _values_equal(found_row, expected_row), f"{found_row} != {expected_row}"
    assert len(found) == len(expected), f"{len(found)} rows instead of {len(expected)}"
