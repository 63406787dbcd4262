"""Resume reporting queries."""

from pyspark.sql import DataFrame, SparkSession

from hireloom.operators import resume_stats, sketches, skills
from hireloom.plans import reports
from hireloom.runtime import scratch_path, spread
from hireloom.sources.tables import read_table, stream_table
from hireloom.streaming.reports import publish_reports


def _read_resumes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "resumes")


def resume_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the five daily reports: skills, languages, English proficiency, majors and degrees."""
    return reports.publish_resume_reports(
        _read_resumes(spark, data_dir), scratch_path(spark, "reports")
    )


def resume_report_from_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the raw CSV cells to resumes, then publish and return the five daily reports."""
    cells = spread(read_table(spark, data_dir, "resume_cells"))
    return reports.publish_reports_from_cells(
        cells, scratch_path(spark, "resumes"), scratch_path(spark, "reports")
    )


def resume_report_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all resumes and return the five published reports."""
    resumes = stream_table(spark, data_dir, "resumes")
    return publish_reports(
        resumes, scratch_path(spark, "reports"), scratch_path(spark, "progress")
    )


def experience_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode work experience into one row per entry, keeping all other resume fields."""
    return resume_stats.explode_group(_read_resumes(spark, data_dir), "experience")


def skill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the mentions of each skill, most frequent first."""
    return resume_stats.skill_counts(_read_resumes(spark, data_dir))


def score_by_education_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean match score by number of education entries."""
    return resume_stats.score_by_education_count(_read_resumes(spark, data_dir))


def top_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most common skills."""
    return resume_stats.top_skills(_read_resumes(spark, data_dir))


def top_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most common languages."""
    return resume_stats.get_top_languages(_read_resumes(spark, data_dir))


def language_proficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of English proficiency levels."""
    return resume_stats.language_proficiency(_read_resumes(spark, data_dir))


def top_majors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most common fields of study."""
    return resume_stats.top_majors(_read_resumes(spark, data_dir))


def top_stated_majors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most common fields of study, excluding nulls and the 'N/A' placeholder before ranking."""
    return resume_stats.top_majors(_read_resumes(spark, data_dir), exclude=["N/A"])


def top_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most common degree names."""
    return resume_stats.top_degrees(_read_resumes(spark, data_dir))


def skill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the required skills missing from each resume."""
    return skills.skill_gaps(_read_resumes(spark, data_dir))


def skill_supply_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each skill, count the resumes that list it, the positions that require it and the postings that mention it."""
    postings = read_table(spark, data_dir, "stored_postings").select(
        "id", "description"
    )
    return skills.compute_supply_and_demand(
        _read_resumes(spark, data_dir), spread(postings)
    )


def score_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and 90th percentile of the match score per target position."""
    return sketches.estimate_score_quantiles(_read_resumes(spark, data_dir))
