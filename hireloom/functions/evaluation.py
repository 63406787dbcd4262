"""Helpers that evaluate an expensive expression only once per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(expr: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``expr`` once, regardless of how many times ``body`` references it."""
    return F.get(F.transform(F.array(expr), body), 0)


def once(expr: Column) -> Column:
    """Wrap ``expr`` in a generator so that downstream filters reuse its result.

    Catalyst pushes a predicate below a projection by inlining the projected expression, which
    would parse a document once per reference. A generator blocks this predicate pushdown.
    """
    return F.explode(F.array(expr))
