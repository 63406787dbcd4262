"""A strict, splittable reader for CSV files with a header and multiline quoted fields.

Spark's built-in reader processes such a file in a single task, alters carriage returns inside fields, and does not
report overlong or truncated records. This reader scans each file split as lines instead. Whether a split starts
inside quotes depends on all preceding text, so the first pass evaluates both starting states. Chaining the results
in split order gives each task of the second pass its initial quote state and record offset.
"""

import re
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hireloom.functions.csv_text import (
    COMPLETE_RECORD,
    normalize_field_names,
    record_cells,
)
from hireloom.functions.evaluation import once
from hireloom.runtime import materialize, spread

_CLOSED_RECORD_RE = re.compile(COMPLETE_RECORD)
_BLANK_LINES = ("", "\r")
_HEADER_ROW_NO = -1
_RECORDS_PER_BATCH = 2000
_FRAGMENT_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "start": pa.int64(),
        "row_no": pa.int64(),
        "text": pa.string(),
        "whole": pa.bool_(),
    }
)

# A split is identified by its file path and byte offset.
FileSplit = tuple[str, int]


def _group_lines_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[FileSplit, Iterator[str]]]:
    lines = (line for batch in batches for line in zip(*batch.to_pydict().values()))
    return (
        (split, map(itemgetter(2), split_lines))
        for split, split_lines in groupby(lines, itemgetter(0, 1))
    )


def _ends_in_quotes(line: str, in_quotes: bool) -> bool:
    return (
        not _CLOSED_RECORD_RE.fullmatch('"' * in_quotes + line)
        if '"' in line
        else in_quotes
    )


def _scan_quote_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each split's final quote state and count of records started, for an unquoted and a quoted start."""
    for (file, start), lines in _group_lines_by_split(batches):
        end_states, record_counts = [False, True], [0, 0]
        for line in lines:
            if line not in _BLANK_LINES:
                record_counts = [
                    count + (not in_quotes)
                    for count, in_quotes in zip(record_counts, end_states)
                ]
                transitions = {
                    in_quotes: _ends_in_quotes(line, in_quotes)
                    for in_quotes in set(end_states)
                }
                end_states = [transitions[in_quotes] for in_quotes in end_states]
        yield pa.record_batch(
            {
                "file": [file],
                "start": [start],
                "ends": [end_states],
                "records": [record_counts],
            }
        )


def _resolve_split_states(
    lines_df: DataFrame,
) -> dict[FileSplit, tuple[bool, int, int]]:
    """Map each split to (starts in quotes, records started earlier in its file, the file's first row_no)."""
    quote_states_df = lines_df.mapInArrow(
        _scan_quote_states,
        "file string, start long, ends array<boolean>, records array<long>",
    )
    split_states, first_row_no = {}, 0
    for file, splits in groupby(sorted(quote_states_df.collect()), itemgetter(0)):
        in_quotes, records_started = False, 0
        for split in splits:
            split_states[file, split.start] = in_quotes, records_started, first_row_no
            in_quotes, records_started = (
                split.ends[in_quotes],
                records_started + split.records[in_quotes],
            )
        if in_quotes:
            raise ValueError(f"{file} ends inside a quoted cell.")
        first_row_no += max(records_started - 1, 0)
    return split_states


def _pieces(
    lines: Iterator[str], in_quotes: bool, records_started: int, first_row_no: int
) -> Iterator[tuple[int, str, bool]]:
    """Yield a split's record fragments as (row_no, text, whole). The first and last may be partial records."""
    buffered_lines, has_start = [], not in_quotes

    def current_row_no() -> int:
        return (
            first_row_no + records_started - 2
            if records_started > 1
            else _HEADER_ROW_NO
        )

    for line in lines:
        if in_quotes or line not in _BLANK_LINES:
            records_started += not in_quotes
            buffered_lines.append(line)
            if not (in_quotes := _ends_in_quotes(line, in_quotes)):
                yield current_row_no(), "\n".join(buffered_lines).removesuffix(
                    "\r"
                ), has_start
                buffered_lines, has_start = [], True
    if buffered_lines:
        yield current_row_no(), "\n".join(buffered_lines), False


def _read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV records as (file, row_no, text). Only records that span splits need a shuffle to reassemble."""
    lines_df = spark.read.text(path, lineSep="\n").select(
        "_metadata.file_path", "_metadata.file_block_start", F.make_valid_utf8("value")
    )
    split_states = _resolve_split_states(lines_df)

    def extract_fragments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fragments = (
            (*split, *fragment)
            for split, lines in _group_lines_by_split(batches)
            for fragment in _pieces(lines, *split_states[split])
        )
        return (
            pa.record_batch(list(zip(*rows)), _FRAGMENT_SCHEMA)
            for rows in batched(fragments, _RECORDS_PER_BATCH)
        )

    fragments_df = materialize(
        lines_df.mapInArrow(extract_fragments, from_arrow_schema(_FRAGMENT_SCHEMA))
    )
    merged_text = F.expr(
        "array_join(array_sort(collect_list(struct(start, text))).text, chr(10)) AS text"
    )
    reassembled_df = (
        fragments_df.where("NOT whole").groupBy("file", "row_no").agg(merged_text)
    )
    return (
        spread(fragments_df.where("whole"))
        .select(*reassembled_df.columns)
        .union(reassembled_df)
    )


def read_csv_export(
    spark: SparkSession, path: str, numbered: bool = False
) -> DataFrame:
    """Read a CSV export as string columns, normalizing the header names to snake case.

    ``path`` may match one file or several with the same header. Records end in LF or CRLF, blank lines are skipped,
    and short records are padded with nulls. A record longer than the header, or a file that ends inside quotes,
    raises an error. If ``numbered`` is set, ``row_no`` is a zero-based record index across the files in name order.
    """
    records_df = _read_records(spark, path).select(
        "file", "row_no", once(record_cells(F.col("text"))).alias("cells")
    )
    headers = (
        records_df.where(F.col("row_no") == _HEADER_ROW_NO)
        .groupBy("cells")
        .agg(F.min("file").alias("file"))
    )
    headers = headers.orderBy("file").take(2)
    if not headers:
        raise ValueError(f"{path} has no header.")
    if len(headers) > 1:
        raise ValueError(
            f"{headers[1].file} has another header than the first file; convert them as a delivery."
        )
    index_columns = ["row_no"] * numbered
    column_names = normalize_field_names(index_columns + headers[0].cells)[
        len(index_columns) :
    ]
    length_error = F.raise_error(
        F.format_string(
            "Record %d, in %s, is longer than the header.", "row_no", "file"
        )
    )
    validated_cells = F.when(
        F.size("cells") <= len(column_names), F.col("cells")
    ).otherwise(length_error)
    return records_df.where(F.col("row_no") != _HEADER_ROW_NO).select(
        *index_columns,
        *(
            F.get(validated_cells, index).alias(name)
            for index, name in enumerate(column_names)
        ),
    )
