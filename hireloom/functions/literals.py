"""Decoders for CSV cells that contain Python literals. Cell contents are never executed.

Spark's JSON parser cannot read ``None``, sets or Python escape sequences, so these run as Arrow UDFs
that decode each distinct cell once per batch.
"""

import ast
import json
import re
import warnings
from collections.abc import Callable
from contextlib import suppress
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, MapType

from hireloom.functions.arrays import replace_surrogates
from hireloom.schemas import STRING, STRING_ARRAY

Decoder = Callable[[Column | str], Column]

# Fast path: most cells are lists of None and strings without escapes, which parse several times faster as JSON.
_PLAIN_LIST = re.compile(r"""\[(?:'[^'"\\\x00-\x1f]*+'|None|[\[\], ])*+""")
_CONTAINERS = (list, tuple, set, dict)


def parse_literal(cell: str) -> Any:
    """Parse a Python literal, returning ``None`` for free text, truncated input and expressions."""
    if _PLAIN_LIST.fullmatch(cell):
        parts = cell.split("'")
        parts[::2] = [unquoted.replace("None", "null") for unquoted in parts[::2]]
        with suppress(ValueError, RecursionError):
            return json.loads('"'.join(parts))
    try:
        return ast.literal_eval(cell)
    except (
        SyntaxError,
        ValueError,
        TypeError,
        OverflowError,
        MemoryError,
        RecursionError,
    ):
        return None


def _text(value: Any) -> str | None:
    if type(value) is str:
        return replace_surrogates(value)
    try:
        return None if value is None or isinstance(value, _CONTAINERS) else str(value)
    except ValueError:
        # A long hexadecimal literal can exceed Python's digit limit for int-to-str conversion.
        return None


def _to_inner_list(value: Any) -> list[str | None] | None:
    if type(value) is list:
        return None if value == [None] else [_text(element) for element in value]
    return None if _text(value) is None else [_text(value)]


def _decode_skills(cell: str) -> list[str | None] | None:
    value = parse_literal(cell)
    return _to_inner_list(value) if type(value) is list else [cell]


def _make_list_parser(convert_item: Callable[[Any], Any]) -> Callable[[str], list]:
    def decode(cell: str) -> list:
        value = parse_literal(cell)
        return [convert_item(item) for item in value] if type(value) is list else []

    return decode


def _decode_string_set(cell: str) -> list[str] | None:
    value = parse_literal(cell)
    if value == {}:
        return []
    if type(value) not in (set, list) or any(type(item) is not str for item in value):
        return None
    return [
        replace_surrogates(item)
        for item in (sorted(value) if type(value) is set else value)
    ]


def _decode_string_map(cell: str) -> list[tuple[str, str | None]] | None:
    value = parse_literal(cell)
    if type(value) is not dict:
        return None
    if any(
        type(key) is not str or type(item) not in (str, int, type(None))
        for key, item in value.items()
    ):
        return None
    return sorted(
        {replace_surrogates(key): _text(item) for key, item in value.items()}.items()
    )


def _classify_literal(cell: str) -> str:
    value = parse_literal(cell)
    return (
        "braces"
        if value == {}
        else type(value).__name__ if isinstance(value, _CONTAINERS) else "other"
    )


def _make_decoder(decode: Callable[[str], Any], data_type: DataType) -> Decoder:
    arrow_type = to_arrow_type(data_type)

    @F.arrow_udf(data_type)
    def decode_literals(cells: pa.Array) -> pa.Array:
        encoded = cells.dictionary_encode()
        with warnings.catch_warnings():
            warnings.simplefilter("ignore")
            values = [decode(cell) for cell in encoded.dictionary.to_pylist()]
        return pa.array(values, arrow_type).take(encoded.indices)

    return decode_literals


def skills_decoder() -> Decoder:
    """Return a UDF that decodes string lists. ``[None]`` becomes null, and a non-list cell is wrapped in an array."""
    return _make_decoder(_decode_skills, STRING_ARRAY)


def list_decoder() -> Decoder:
    """Return a UDF that decodes string lists. Numbers become strings, containers null, and non-list cells ``[]``."""
    return _make_decoder(_make_list_parser(_text), STRING_ARRAY)


def nested_list_decoder() -> Decoder:
    """Return a UDF that decodes nested string lists. Scalar items are wrapped, and an inner ``[None]`` becomes null."""
    return _make_decoder(_make_list_parser(_to_inner_list), ArrayType(STRING_ARRAY))


def set_decoder() -> Decoder:
    """Return a UDF that decodes string sets (sorted) and string lists (order preserved). Other input becomes null."""
    return _make_decoder(_decode_string_set, STRING_ARRAY)


def dict_decoder() -> Decoder:
    """Return a UDF that decodes dicts of str to str, int or ``None``, sorted by key. Other input becomes null."""
    return _make_decoder(_decode_string_map, MapType(STRING, STRING))


def kind_decoder() -> Decoder:
    """Return a UDF that classifies a cell as 'list', 'tuple', 'set', 'dict', 'braces' (for ``{}``) or 'other'."""
    return _make_decoder(_classify_literal, STRING)
