"""Strict JSON parsing with Spark's built-in parser."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from hireloom.functions.evaluation import let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

_FRACTIONAL_VALUE = r'"\s*+:\s*+-?\d++[.eE]'
_UP_TO_NEXT_FRACTION = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|-?\d++(?![.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*+:)"
)


def parse_json_strict(text: Column, data_type: str) -> Column:
    """Parse ``text`` as ``data_type``, returning null unless the entire string is one valid value of that type.

    On its own, ``from_json`` ignores trailing content and returns partial results for malformed input.
    Wrapping the text in an envelope object exposes both errors. The envelope's keys are random, so the input
    cannot inject JSON that closes it and opens another.
    """
    keys = [uuid.uuid4().hex for _ in range(2)]
    envelope = F.from_json(
        F.concat(
            F.lit(f'{{"found":{{"{keys[0]}":'), text, F.lit(f',"{keys[1]}":null}}}}')
        ),
        f"found map<string, {data_type}>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )
    return let(
        envelope,
        lambda parsed: F.when(
            parsed["corrupt"].isNull() & (F.map_keys(parsed["found"]) == F.lit(keys)),
            parsed["found"][keys[0]],
        ),
    )


def quote_fractions(text: Column) -> Column:
    """Quote floating-point numbers in JSON text so that 12500000.50 is not read as '1.25000005E7'."""
    return F.when(
        text.rlike(_FRACTIONAL_VALUE),
        F.regexp_replace(text, _UP_TO_NEXT_FRACTION, '$1"$2"'),
    ).otherwise(text)


def has_null(values: Column) -> Column:
    """Return whether an array contains a null element."""
    return F.exists(values, F.isnull)
