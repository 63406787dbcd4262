"""Parse CSV text stored in a column and normalize export headers.

Spark's CSV reader uses one header for all files and cannot detect an unterminated quote at the end of a file.
Deliveries mix schemas and must be validated per file, so their text is parsed with regular expressions.
"""

import re
from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column
from pyspark.sql import functions as F

from hireloom.functions.evaluation import let
from hireloom.functions.text import BYTE_ORDER_MARK

# Headers that exporters use for the row index, and the column name that both normalize to.
INDEX_HEADERS = ("", "Unnamed: 0")
INDEX_COLUMN = "unnamed_0"

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_UNQUOTED_CONTENT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_CELL = rf'(?:"{_QUOTED_CONTENT}"|(?!")){_UNQUOTED_CONTENT}'
COMPLETE_RECORD = rf"{_CELL}(?:,{_CELL})*+"
_RECORD = rf"\G(?:\r?\n)*+({COMPLETE_RECORD})(?:\r?\n|\z)"
_QUOTED_CELL = rf'(?s)\A"({_QUOTED_CONTENT})"(.*)'
_NAME_SEPARATORS = r"[ \t\r\n.:-]+"


def _unquote(cell: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(cell, _QUOTED_CELL, 1), F.lit('""'), F.lit('"')
    )
    return F.when(
        cell.startswith('"'),
        F.concat(unescaped, F.regexp_extract(cell, _QUOTED_CELL, 2)),
    ).otherwise(cell)


def record_cells(record: Column) -> Column:
    """Split one CSV record into unquoted cells. The record must not include its line terminator."""
    return F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(rf"\G,({_CELL})")),
        _unquote,
    )


def parse_csv_rows(content: Column) -> Column:
    """Parse CSV text into rows of cells, header first, skipping empty lines.

    Returns null if the text has no header, has an unterminated quote or has a record with more cells than the header.
    """
    # The last match is empty only if the regex consumed the entire text.
    parsed_rows = let(
        F.regexp_extract_all(content, F.lit(_RECORD)),
        lambda matches: F.when(
            F.try_element_at(matches, F.lit(-1)) == "",
            F.transform(F.array_remove(matches, ""), record_cells),
        ),
    )
    return let(
        parsed_rows,
        lambda rows: F.when(
            F.array_max(F.transform(rows, F.array_size))
            == F.array_size(F.get(rows, 0)),
            rows,
        ),
    )


def _count_prior_occurrences(names: Column, name: Column, index: Column) -> Column:
    return index - F.array_size(F.array_remove(F.slice(names, 1, index), name))


def repair_header(header: Column) -> Column:
    """Strip byte order marks and rename the target position's responsibilities column to ``responsibilities_1``."""

    def repair_names(names: Column) -> Column:
        def repair_name(name: Column, index: Column) -> Column:
            is_second_occurrence = (name == "responsibilities") & (
                _count_prior_occurrences(names, name, index) == 1
            )
            return F.when(
                is_second_occurrence | (name == "responsibilities.1"),
                "responsibilities_1",
            ).otherwise(name)

        return F.transform(names, repair_name)

    return let(
        F.transform(header, lambda name: F.replace(name, F.lit(BYTE_ORDER_MARK))),
        repair_names,
    )


def normalize_header_column(header: Column) -> Column:
    """Normalize a header stored in an array column; the Column counterpart of ``normalize_field_names``."""

    def to_snake_case(name: Column) -> Column:
        cleaned = F.regexp_replace(
            F.lower(F.replace(name, F.lit(BYTE_ORDER_MARK))), _NAME_SEPARATORS, "_"
        )
        return F.coalesce(F.nullif(cleaned, F.lit("")), F.lit(INDEX_COLUMN))

    def suffix_duplicates(names: Column) -> Column:
        return F.transform(
            names,
            lambda name, index: F.concat_ws(
                "_", name, F.nullifzero(_count_prior_occurrences(names, name, index))
            ),
        )

    return let(F.transform(header, to_snake_case), suffix_duplicates)


def normalize_field_names(header: Sequence[str]) -> list[str]:
    """Convert headers to unique snake_case names: 'Job ID' becomes job_id, and a second 'x' becomes x_1."""
    names = []
    for raw_name in header:
        name = (
            re.sub(_NAME_SEPARATORS, "_", raw_name.replace(BYTE_ORDER_MARK, "").lower())
            or INDEX_COLUMN
        )
        candidates = (f"{name}_{suffix}" if suffix else name for suffix in count())
        names.append(
            next(candidate for candidate in candidates if candidate not in names)
        )
    return names
