"""Column expressions for resume data."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def distinct_resume_skills() -> Column:
    """Return a resume's distinct skills in order of first occurrence; never null."""
    return F.expr("array_distinct(array_compact(coalesce(skills, array())))")


def required_skills() -> Column:
    """Return the distinct non-empty lines of the target position's required skills, in order; never null."""
    return F.expr(
        "array_distinct(array_remove(split(coalesce(skills_required, ''), chr(10)), ''))"
    )


def skills_text() -> Column:
    """Concatenate a resume's skills into one string for the encoder, keeping duplicates."""
    return F.concat_ws(" ", "skills")


def score_or_null() -> Column:
    """Return the match label with NaN as null. Spark sorts NaN above all numbers, so it would pass any threshold."""
    return F.expr("nanvl(matched_score, NULL)")


def has_finite_score() -> Column:
    """Check whether the match label is finite, and therefore usable for training."""
    return F.expr("abs(matched_score) < double('Infinity')")
