"""Queries for crawling, ingesting and monitoring the posting feed."""

from pyspark.sql import DataFrame, SparkSession

from hireloom.operators import history, hits, landed, paging, sketches
from hireloom.plans import deliveries, ingest
from hireloom.runtime import scratch_path, spread
from hireloom.schemas import CRAWLED_HIT_SCHEMA, POSTING_FIELDS
from hireloom.sources.output import OutputTable
from hireloom.sources.pages import make_replay_source
from hireloom.sources.tables import read_landed_files, read_table, stream_table
from hireloom.streaming import postings


def create_posting_table(spark: SparkSession, data_dir: str) -> OutputTable:
    """Create a posting table seeded from ``stored_postings``."""
    return ingest.open_posting_table(
        spark,
        scratch_path(spark, "postings"),
        read_table(spark, data_dir, "stored_postings"),
    )


def crawl_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded searches for the listed locations and return all hits, read back from JSON staging."""
    source = make_replay_source(read_table(spark, data_dir, "api_pages"))
    staging = ingest.hand_off(spark, scratch_path(spark, "hits"))
    return ingest.crawl(
        source, read_table(spark, data_dir, "search_locations"), staging
    ).frame


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pagination progress and stop reason for each crawl and location."""
    pages, locations = (
        read_table(spark, data_dir, name) for name in ("api_pages", "search_locations")
    )
    return paging.crawl_coverage(pages, locations)


def crawl_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request of the recorded crawls with its status, outcome and the crawl's cumulative hit count."""
    pages, locations = (
        read_table(spark, data_dir, name) for name in ("api_pages", "search_locations")
    )
    return ingest.crawl_and_log_requests(
        make_replay_source(pages), locations, scratch_path(spark, "crawl"), crawls=pages
    )[1]


def ingest_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl and load all recorded pages and return the posting table; ``is_new`` flags the inserted rows."""
    pages = read_table(spark, data_dir, "api_pages")
    table = create_posting_table(spark, data_dir)
    existing = table.read()
    staging = ingest.hand_off(spark, scratch_path(spark, "hits"))
    inserted = ingest.ingest(make_replay_source(pages), None, staging, table).frame
    return existing.selectExpr("*", "false AS is_new").union(
        inserted.selectExpr(*POSTING_FIELDS, "true AS is_new")
    )


def ingest_postings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the recorded pages and return the inserted postings, each with the crawl that first found it."""
    table = create_posting_table(spark, data_dir)
    postings.ingest_page_stream(
        stream_table(spark, data_dir, "api_pages"),
        table,
        scratch_path(spark, "progress"),
    )
    return table.written(CRAWLED_HIT_SCHEMA).select(*POSTING_FIELDS, "crawl_id")


def load_posting_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed JSON files and return the inserted postings with their source file and record number."""
    files = spread(read_landed_files(spark, data_dir, "postings_json"))
    return deliveries.load_posting_files(
        files, create_posting_table(spark, data_dir)
    ).frame


def posting_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag missing or malformed posting files and count the records with a valid id in the remaining files."""
    return landed.validate_posting_files(
        read_landed_files(spark, data_dir, "postings_json")
    )


def load_outcomes_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a backfill and count each batch's hits by outcome: invalid, already stored, duplicate or inserted."""
    return ingest.backfill(
        read_table(spark, data_dir, "posting_hits"),
        create_posting_table(spark, data_dir),
    )


def distinct_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct posting version in the feed with its hit count."""
    return hits.count_posting_versions(read_table(spark, data_dir, "posting_hits"))


def posting_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the version history (SCD Type 2) of each posting, with validity ranges and changed fields."""
    versions = history.posting_history(read_table(spark, data_dir, "posting_hits"))
    return OutputTable(spark, scratch_path(spark, "history")).replace(versions).frame


def cap_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 1,000 hits for a trial run of the recommender."""
    return hits.get_earliest_hits(read_table(spark, data_dir, "posting_hits"))


def daily_hits_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full feed and count hits and invalid ids per day and location."""
    hit_stream = stream_table(spark, data_dir, "posting_hits")
    return postings.monitor_hits(
        hit_stream, scratch_path(spark, "daily-hits"), scratch_path(spark, "progress")
    )


def distinct_postings_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of postings and companies in the feed, per location and overall."""
    return sketches.estimate_distinct_by_location(
        read_table(spark, data_dir, "posting_hits")
    )


def frequent_title_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words with a frequency of at least 0.2% in the feed's titles, with approximate counts."""
    return sketches.find_frequent_title_words(
        read_table(spark, data_dir, "posting_hits")
    )
