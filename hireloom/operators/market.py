"""Job market analytics over the postings table."""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hireloom.functions.dates import parse_utc_timestamp, utc_literal
from hireloom.functions.evaluation import once
from hireloom.functions.text import in_region, words
from hireloom.operators.ranking import (
    count_elements,
    order_by_measure_desc,
    top_k,
    top_k_per_group,
)
from hireloom.runtime import materialize

REGION_NAME = "California"
REGION_CODE = "CA"
RECENT_DAYS = 30


def filter_by_region(
    postings: DataFrame, name: str = REGION_NAME, code: str = REGION_CODE
) -> DataFrame:
    """Keep postings whose location contains the region's name or equals its code."""
    return postings.filter(in_region(F.col("location"), name, code))


def filter_recent(
    postings: DataFrame, as_of: datetime, days: int = RECENT_DAYS
) -> DataFrame:
    """Keep postings dated at most ``days`` before ``as_of``. Future dates are kept; unparseable ones are dropped."""
    return postings.filter(
        parse_utc_timestamp(F.col("date")) >= utc_literal(as_of - timedelta(days=days))
    )


def title_word_counts(postings: DataFrame, threshold: int = 5) -> DataFrame:
    """Return counts of title words that occur more than ``threshold`` times, most frequent first."""
    counts = count_elements(postings, words("title"), "word")
    return counts.filter(F.col("count") > threshold).orderBy(
        *order_by_measure_desc("count", "word")
    )


def count_by_job_type(postings: DataFrame) -> DataFrame:
    """Count postings per job type. Empty strings are excluded, while nulls form their own group."""
    filtered_postings = postings.filter(~F.col("type").eqNullSafe(""))
    return (
        filtered_postings.groupBy("type")
        .count()
        .orderBy(*order_by_measure_desc("count", "type"))
    )


def get_top_companies(postings: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` companies by posting count, each with its distinct titles sorted with nulls last.

    Titles are collected only for the top companies, and only after deduplication.
    """
    counts = postings.groupBy("company").agg(F.expr("count(1) AS job_count"))
    top_companies = top_k(
        counts, order_by_measure_desc("job_count", "company"), k
    ).withColumnRenamed("company", "winner")
    titles = (
        postings.join(F.broadcast(top_companies), F.expr("company <=> winner"))
        .select("rank", "company", "job_count", "title")
        .distinct()
    )
    # Wrap titles in a struct to preserve nulls, which collect_list would drop.
    sorted_titles = F.expr("array_sort(collect_list(struct(title)).title) AS titles")
    return (
        titles.groupBy("rank", "company", "job_count")
        .agg(sorted_titles)
        .orderBy("rank")
    )


def top_companies_by_location(postings: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` companies by posting count in each location, with their distinct title counts."""
    company_counts = (
        postings.groupBy("location", "company", "title")
        .count()
        .groupBy("location", "company")
        .agg(F.sum("count").alias("job_count"), F.expr("count(1) AS title_count"))
    )
    ranked = top_k_per_group(
        company_counts, ["location"], order_by_measure_desc("job_count", "company"), k
    )
    return ranked.select("location", "rank", "company", "job_count", "title_count")


def compute_weekly_trend(postings: DataFrame) -> DataFrame:
    """Count postings per location and UTC week, with the change from the previous calendar week."""
    week_start = F.trunc(parse_utc_timestamp(F.col("date")).cast("date"), "week")
    weekly_counts = (
        postings.select("location", once(week_start).alias("week_start"))
        .filter("week_start IS NOT NULL")
        .groupBy("location", "week_start")
        .agg(F.expr("count(1) AS postings"))
    )
    window = Window.partitionBy("location").orderBy("week_start")
    is_consecutive_week = (
        F.datediff("week_start", F.lag("week_start").over(window)) == 7
    )
    previous_week_count = F.when(
        is_consecutive_week, F.lag("postings").over(window)
    ).otherwise(0)
    return weekly_counts.withColumn(
        "weekly_change", F.col("postings") - previous_week_count
    )


def build_market_report(
    postings: DataFrame, as_of: datetime, days: int = RECENT_DAYS
) -> DataFrame:
    """Union title word counts, job type counts, top companies and the recent posting count into one report."""
    sections = [
        title_word_counts(postings).selectExpr(
            "'title_word' AS section", "word AS label", "count"
        ),
        count_by_job_type(postings).selectExpr(
            "'job_type' AS section", "type AS label", "count"
        ),
        get_top_companies(postings).selectExpr(
            "'company' AS section", "company AS label", "job_count AS count", "titles"
        ),
        filter_recent(postings, as_of, days).selectExpr(
            "'recent' AS section", f"'last_{days:d}_days' AS label", "count(1) AS count"
        ),
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), sections
    )


def count_benefits_by_sector(jobs: DataFrame) -> DataFrame:
    """Count the converted job descriptions offering each benefit per sector, with their share of the sector's jobs."""
    # Append a null benefit to each job so that the same aggregation also computes the sector totals.
    job_benefits = jobs.selectExpr(
        "company_profile['Sector'] AS sector",
        "explode(array_append(array_distinct(coalesce(benefits, array())), string(NULL))) AS benefit",
    )
    counts = materialize(
        job_benefits.groupBy("sector", "benefit").agg(F.expr("count(1) AS jobs"))
    )
    sector_totals = counts.filter("benefit IS NULL").selectExpr(
        "sector AS whole_sector", "jobs AS sector_jobs"
    )
    return (
        counts.filter("benefit IS NOT NULL")
        .join(sector_totals, F.expr("sector <=> whole_sector"))
        .selectExpr("sector", "benefit", "jobs", "jobs / sector_jobs AS share")
    )


def build_job_catalog(
    postings: DataFrame, merged_jobs: DataFrame, descriptions: DataFrame
) -> DataFrame:
    """Union crawled postings and both converted exports under a common schema, tagging each row with its origin."""
    export_cols = (
        "row_no AS origin_key",
        "job_title AS title",
        "company",
        "location",
        "work_type AS type",
    )
    export_cols_with_date = (*export_cols, "posting_date AS date")
    posting_cols = (
        "id AS origin_key",
        "title",
        "company",
        "location",
        "type",
        "date",
        "description",
    )
    return (
        postings.selectExpr("'stored_postings' AS origin", *posting_cols)
        .unionByName(
            merged_jobs.selectExpr(
                "'merged_job_cells' AS origin",
                *export_cols_with_date,
                "string(NULL) AS description",
            )
        )
        .unionByName(
            descriptions.selectExpr(
                "'job_description_cells' AS origin",
                *export_cols_with_date,
                "job_description AS description",
            )
        )
    )
