"""Aggregate statistics on the skills, languages and education listed in resumes."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.functions.resumes import score_or_null
from hireloom.operators.ranking import count_elements, order_by_measure_desc, top_k

TOP_K = 5


def _skills_column() -> Column:
    return F.col("skills")


def _languages_column() -> Column:
    return F.col("languages.languages")


def _proficiency_levels_column(language: str = "English") -> Column:
    return F.filter("languages", lambda entry: entry["languages"] == language)[
        "proficiency_levels"
    ]


def _majors_column() -> Column:
    return F.col("education.major_field_of_studies")


def _degrees_column() -> Column:
    return F.col("education.degree_names")


class ReportSpec(NamedTuple):
    """Definition of a daily report: its title, the resume values to count and an optional top-k limit."""

    title: str
    values: Callable[[], Column]
    limit: int | None

    def count(self, resumes: DataFrame) -> DataFrame:
        """Return every ``category`` with its ``count``."""
        return count_elements(resumes, self.values(), "category")

    def finish(self, counts: DataFrame) -> DataFrame:
        """Return the rows to publish. The null category is dropped after the limit, so a top five may have four rows."""
        sorted_counts = counts.select("category", "count").orderBy(
            *order_by_measure_desc("count", "category")
        )
        top_counts = (
            sorted_counts if self.limit is None else sorted_counts.limit(self.limit)
        )
        return top_counts.filter("category IS NOT NULL")


# Reports are published under these titles.
REPORTS = (
    ReportSpec("Top Skills", _skills_column, TOP_K),
    ReportSpec("Top Language Known", _languages_column, TOP_K),
    ReportSpec("English Proficiency Level", _proficiency_levels_column, None),
    ReportSpec("Major Field of Study", _majors_column, TOP_K),
    ReportSpec("Popular Education-Degree", _degrees_column, TOP_K),
)


def compute_report_counts(resumes: DataFrame) -> DataFrame:
    """Count by ``report`` and ``category`` in a single aggregation, which a streaming query can maintain as state."""
    report_structs = [
        F.struct(F.lit(report.title).alias("report"), report.values().alias("found"))
        for report in REPORTS
    ]
    return (
        resumes.select(F.inline(F.array(*report_structs)))
        .select("report", F.explode("found").alias("category"))
        .groupBy("report", "category")
        .count()
    )


def _get_most_common(
    resumes: DataFrame, array_col: Column, output_col: str, k: int
) -> DataFrame:
    return top_k(
        count_elements(resumes, array_col, output_col),
        order_by_measure_desc("count", output_col),
        k,
    )


def skill_counts(resumes: DataFrame) -> DataFrame:
    """Count the occurrences of each skill, most frequent first."""
    return count_elements(resumes, _skills_column(), "skill").orderBy(
        *order_by_measure_desc("count", "skill")
    )


def top_skills(resumes: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the ``k`` most frequent skills."""
    return _get_most_common(resumes, _skills_column(), "skill", k)


def get_top_languages(resumes: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the ``k`` most frequent languages."""
    return _get_most_common(resumes, _languages_column(), "language", k)


def top_degrees(resumes: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the ``k`` most frequent degree names."""
    return _get_most_common(resumes, _degrees_column(), "degree", k)


def top_majors(
    resumes: DataFrame, k: int = TOP_K, exclude: Sequence[str] = ()
) -> DataFrame:
    """Return the non-null majors among the ``k`` most frequent.

    Null counts toward the limit by default. If ``exclude`` lists placeholder values, both those values and
    null are filtered out before the limit.
    """
    counts = count_elements(resumes, _majors_column(), "major")
    if exclude:
        counts = counts.filter(~F.col("major").isin(*exclude))
    return (
        counts.orderBy(*order_by_measure_desc("count", "major"))
        .limit(k)
        .filter("major IS NOT NULL")
    )


def language_proficiency(resumes: DataFrame, language: str = "English") -> DataFrame:
    """Count the occurrences of each proficiency level for the given language."""
    return count_elements(
        resumes, _proficiency_levels_column(language), "level"
    ).orderBy(*order_by_measure_desc("count", "level"))


def score_by_education_count(resumes: DataFrame) -> DataFrame:
    """Return the mean match label by number of education entries, highest mean first."""
    return (
        resumes.groupBy(
            F.expr("coalesce(array_size(education.degree_names), 0) AS num_edu")
        )
        .agg(F.avg(score_or_null()).alias("avg_score"))
        .orderBy(*order_by_measure_desc("avg_score", "num_edu"))
    )


def explode_group(resumes: DataFrame, group_col: str) -> DataFrame:
    """Explode a nested group into one row per entry, indexed by ``entry_no``, preserving all other columns."""
    other_cols = [name for name in resumes.columns if name != group_col]
    exploded = resumes.select(
        *other_cols, F.posexplode(group_col).alias("entry_no", group_col)
    )
    return exploded.select(
        "candidate_id",
        "entry_no",
        *(name for name in resumes.columns if name != "candidate_id")
    )
