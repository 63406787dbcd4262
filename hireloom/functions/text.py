"""Column expressions for titles, locations, skills and raw text fields."""

import re
import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# CSV cell values treated as missing. These are the default NA values of pandas, which wrote the exports.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def quote_identifier(name: str) -> str:
    """Backtick-quote a column name so that Spark reads it literally, including any dots."""
    return "`" + name.replace("`", "``") + "`"


def to_sql_literals(values: Iterable[str]) -> str:
    """Format strings as a list of SQL literals, which takes a single JVM call regardless of its length."""
    escaped = (
        re.sub(r"[\\'$]", lambda match: f"\\u{ord(match[0]):04x}", value)
        for value in values
    )
    return ", ".join(f"'{value}'" for value in escaped)


def missing_as_null(col_name: str) -> Column:
    """Return the string column ``col_name``, with values that exactly match ``MISSING_TOKENS`` replaced by null."""
    quoted = quote_identifier(col_name)
    return F.expr(
        f"IF({quoted} IN ({to_sql_literals(MISSING_TOKENS)}), NULL, {quoted}) AS {quoted}"
    )


def whole_number(text: Column) -> Column:
    """Parse digits with an optional minus sign as a 64-bit integer; anything else is null."""
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("long"))


def decimal_number(text: Column) -> Column:
    """Parse a decimal number with an optional exponent as a double; anything else is null."""
    return F.when(
        text.rlike(r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"),
        text.try_cast("double"),
    )


def words(text: Column | str) -> Column:
    """Split text on single spaces. A doubled or trailing space produces an empty word."""
    return F.split(text, " ")


def tokens(text: Column | str, extra_chars: str = "") -> Column:
    """Tokenize text into lowercased runs of ASCII letters, digits and ``extra_chars``."""
    # The JVM matches a regex class of single characters several times faster than a class of ranges.
    cleaned = F.regexp_replace(
        text, f"[^{string.ascii_letters}{string.digits}{re.escape(extra_chars)} ]", " "
    )
    return F.array_remove(words(F.lower(cleaned)), "")


def in_region(location: Column, region_name: str, region_code: str) -> Column:
    """Check whether a location contains the region name or equals the region code, ignoring ASCII case."""
    return location.rlike(rf"(?i){re.escape(region_name)}|\A{re.escape(region_code)}\z")


def digest(*cols: Column | str) -> Column:
    """Hash columns into a 32-byte key to avoid shuffling long values. Null and empty strings hash differently."""
    return F.unhex(F.sha2(F.to_json(F.array(*cols)), 256))
