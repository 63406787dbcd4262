"""Vector arithmetic on array columns, in double precision."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hireloom.functions.text import quote_identifier


def _dot_sql(left_col: str, right_col: str) -> str:
    products = f"zip_with({quote_identifier(left_col)}, {quote_identifier(right_col)}, (x, y) -> double(x) * y)"
    return f"aggregate({products}, 0D, (total, x) -> total + x)"


def _norm_sql(vector_col: str) -> str:
    return f"sqrt(aggregate({quote_identifier(vector_col)}, 0D, (total, x) -> total + double(x) * x))"


def inverse_norm(vector_col: str) -> Column:
    """Return the reciprocal of a vector column's L2 norm, or 0 for a zero or null vector."""
    return F.expr(f"coalesce(try_divide(1D, {_norm_sql(vector_col)}), 0D)")


def cosine_similarity(left_col: str, right_col: str) -> Column:
    """Return the cosine similarity of two vector columns, or 0 if either is zero or null."""
    return F.expr(
        f"coalesce(try_divide({_dot_sql(left_col, right_col)}, {_norm_sql(left_col)} * {_norm_sql(right_col)}), 0D)"
    )


def distance(left_col: str, right_col: str) -> Column:
    """Return the Euclidean distance between two vector columns."""
    diffs = f"zip_with({quote_identifier(left_col)}, {quote_identifier(right_col)}, (x, y) -> double(x) - y)"
    return F.expr(f"sqrt(aggregate({diffs}, 0D, (total, gap) -> total + gap * gap))")
