"""Parse nested JSON records whose keys and value types are not known in advance.

``from_json`` needs the exact keys in its schema and coerces objects and booleans to strings in string
fields. Résumé files have malformed keys and mixed types, so they are decoded in Arrow batches.
"""

import json
import re
from collections import Counter
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, DoubleType, StructType

from hireloom.functions.arrays import replace_surrogates
from hireloom.functions.text import BYTE_ORDER_MARK

_SHORT_INTEGER = re.compile(r"-?\d{1,19}")


class _RawNumber(str):
    """A JSON number preserved as its source text."""


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def load_strict(text: str | None) -> Any:
    """Parse a JSON string, returning ``None`` if it is missing or invalid."""
    try:
        return json.loads(
            text or "",
            parse_int=_RawNumber,
            parse_float=_RawNumber,
            parse_constant=_reject_constant,
        )
    except (ValueError, RecursionError):
        return None


def _parse_records(text: str | None) -> list[dict] | None:
    records = load_strict(text)
    return (
        records
        if type(records) is list and all(type(record) is dict for record in records)
        else None
    )


def _repair_key(key: str) -> str:
    key = key.replace(BYTE_ORDER_MARK, "").lower()
    return "responsibilities_1" if key == "responsibilities.1" else key


def _make_converter(data_type: DataType) -> Callable[[Any], Any]:
    """Build a function that converts a JSON value to ``data_type``, returning ``None`` on a type mismatch."""
    if isinstance(data_type, StructType):
        converters = [
            (field.name, _make_converter(field.dataType)) for field in data_type
        ]
        return lambda value: (
            {name: convert(value.get(name)) for name, convert in converters}
            if type(value) is dict
            else None
        )
    if isinstance(data_type, ArrayType):
        convert = _make_converter(data_type.elementType)
        return lambda value: (
            [convert(element) for element in value] if type(value) is list else None
        )
    if isinstance(data_type, DoubleType):
        return lambda value: float(value) if type(value) is _RawNumber else None
    return lambda value: replace_surrogates(value) if isinstance(value, str) else None


def parse_json_records(content: Column | str, schema: StructType) -> Column:
    """Parse a JSON array of objects into ``schema`` structs, normalizing top-level keys. Other input returns null."""
    convert = _make_converter(schema)
    arrow_type = to_arrow_type(ArrayType(schema))

    def parse_file(text: str | None) -> list[dict] | None:
        records = _parse_records(text)
        return records and [
            convert({_repair_key(key): value for key, value in record.items()})
            for record in records
        ]

    @F.arrow_udf(ArrayType(schema))
    def decode_json_records(texts: pa.Array) -> pa.Array:
        return pa.array([parse_file(text.as_py()) for text in texts], arrow_type)

    return decode_json_records(content)


def _scalar_type(value: Any) -> str:
    if type(value) is _RawNumber:
        return (
            "bigint"
            if _SHORT_INTEGER.fullmatch(value) and -(2**63) <= int(value) < 2**63
            else "double"
        )
    return "boolean" if type(value) is bool else "string"


def _iter_scalar_types(records: list[dict]) -> Iterator[tuple[str, str]]:
    """Yield the path and type of every non-null scalar at any nesting depth."""
    stack = [("", record) for record in records]
    while stack:
        path, value = stack.pop()
        if type(value) is dict:
            stack += [(f"{path}/{key}", child) for key, child in value.items()]
        elif type(value) is list:
            stack += [(f"{path}[]", child) for child in value]
        elif value is not None:
            yield path, _scalar_type(value)


def count_scalars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the ``value_count`` per ``path`` and ``data_type`` for the records in each batch of file contents."""
    for batch in batches:
        counts = Counter()
        for text in batch["content"]:
            counts.update(_iter_scalar_types(_parse_records(text.as_py()) or []))
        if counts:
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "path": replace_surrogates(path[1:]),
                        "data_type": data_type,
                        "value_count": count,
                    }
                    for (path, data_type), count in counts.items()
                ]
            )
