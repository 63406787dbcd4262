"""Job market reporting queries."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from hireloom.operators import conversion, market
from hireloom.plans import reports
from hireloom.runtime import scratch_path, spread
from hireloom.sources.output import OutputTable
from hireloom.sources.tables import read_table

# The standard tables end the day before this date. A fixed timestamp keeps the reports reproducible.
AS_OF = datetime(2024, 3, 31, tzinfo=timezone.utc)


def _read_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_postings")


def regional_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the California postings for downstream queries and return them."""
    return reports.store_regional_postings(
        _read_postings(spark, data_dir), scratch_path(spark, "region")
    )


def regional_market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report title words, job types, top companies and the recent posting count for the stored California postings."""
    return reports.build_regional_market_report(
        _read_postings(spark, data_dir), scratch_path(spark, "region"), AS_OF
    )


def title_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words that occur more than five times in California posting titles."""
    return market.title_word_counts(
        market.filter_by_region(_read_postings(spark, data_dir))
    )


def job_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count California postings by job type."""
    return market.count_by_job_type(
        market.filter_by_region(_read_postings(spark, data_dir))
    )


def top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 companies by California posting count, each with its distinct titles."""
    return market.get_top_companies(
        market.filter_by_region(_read_postings(spark, data_dir))
    )


def recent_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return California postings from the last 30 days, relative to ``AS_OF``."""
    return market.filter_recent(
        market.filter_by_region(_read_postings(spark, data_dir)), AS_OF
    )


def top_companies_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 companies by posting count in each location."""
    return market.top_companies_by_location(_read_postings(spark, data_dir))


def weekly_hiring_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings by location and week, with the week-over-week change."""
    return market.compute_weekly_trend(_read_postings(spark, data_dir))


def benefits_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the benefits offered in job descriptions by company sector."""
    cells = spread(read_table(spark, data_dir, "job_description_cells"))
    return market.count_benefits_by_sector(conversion.type_job_descriptions(cells))


def unified_job_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a catalog combining the crawled postings and both job exports."""
    merged_jobs, job_descriptions = (
        conversion.clean_cells(read_table(spark, data_dir, name))
        for name in ("merged_job_cells", "job_description_cells")
    )
    catalog = market.build_job_catalog(
        _read_postings(spark, data_dir), merged_jobs, job_descriptions
    )
    return OutputTable(spark, scratch_path(spark, "catalog")).replace(catalog).frame
