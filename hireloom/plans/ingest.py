"""Jobs that crawl the posting search and load the hits into the posting table."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hireloom.operators import hits as hit_operators
from hireloom.operators import paging
from hireloom.runtime import CountedFrame
from hireloom.schemas import CRAWLED_HIT_SCHEMA, POSTING_SCHEMA, POSTING_FIELDS
from hireloom.sources.output import OutputTable
from hireloom.sources.pages import PageSource

log = logging.getLogger(__name__)

_MAX_STOPS_LOGGED = 100


def open_posting_table(
    spark: SparkSession, path: str, base: DataFrame | None = None
) -> OutputTable:
    """Open the posting table, which has one row per ID. ``base`` holds the postings that predate the first load."""
    return OutputTable(spark, path, POSTING_SCHEMA, base=base)


def hand_off(spark: SparkSession, path: str) -> OutputTable:
    """Open the JSON Lines staging table that holds crawled hits for the load step."""
    return OutputTable(spark, path, CRAWLED_HIT_SCHEMA, file_format="json")


def crawl_and_log_requests(
    source: PageSource, locations: DataFrame, path: str, crawls: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Crawl every location, then write the ``pages`` and ``requests`` tables under ``path`` and return them.

    ``pages`` contains every response, including failures. ``requests`` has one row per request in ``crawls``
    (by default, the crawls with at least one page), including the reason and HTTP status wherever pagination
    stopped. Up to ``_MAX_STOPS_LOGGED`` of these final requests are logged, failures first.
    """
    spark = locations.sparkSession
    pages = OutputTable(spark, f"{path}/pages").replace(source(locations)).frame
    request_log = paging.build_request_log(
        pages, locations, pages if crawls is None else crawls
    )
    requests = OutputTable(spark, f"{path}/requests").replace(request_log).frame
    final_requests = requests.filter("outcome != 'ok'").orderBy(
        requests["outcome"] == "exhausted", *paging.SEARCH_KEYS
    )
    for row in final_requests.take(_MAX_STOPS_LOGGED):
        level = logging.INFO if row.outcome == "exhausted" else logging.WARNING
        log.log(
            level,
            "%(location)s stopped at page %(page)d: %(outcome)s, HTTP status %(status)s.",
            row.asDict(),
        )
    return pages, requests


def crawl(
    source: PageSource, locations: DataFrame | None, output: OutputTable
) -> CountedFrame:
    """Paginate through the search results for every location and save the hits with their arrival order."""
    saved = output.replace(paging.extract_page_hits(source(locations)))
    log.info("Saved %d hits.", saved.rows)
    return saved


def load_hits(
    hits: DataFrame, table: OutputTable, order_by: Sequence[str] = paging.ARRIVAL_ORDER
) -> CountedFrame:
    """Insert the earliest hit for each new ID, and return the inserted rows with their ``order_by`` columns.

    Hits are deduplicated against the target table, so repeated or restarted loads are idempotent.
    """
    new_postings = hit_operators.get_new_postings(
        hits.select(*POSTING_FIELDS, *order_by), table.read(), order_by
    )
    inserted = table.append(new_postings)
    log.info("Inserted %d new postings.", inserted.rows)
    return inserted


def ingest(
    source: PageSource,
    locations: DataFrame | None,
    staging: OutputTable,
    table: OutputTable,
) -> CountedFrame:
    """Crawl, then load. Staged hits are retained, so ``load_hits(staging.read(), table)`` reruns only the load."""
    return load_hits(crawl(source, locations, staging).frame, table)


def backfill(hits: DataFrame, table: OutputTable) -> DataFrame:
    """Load staged batches in ``hit_id`` order, and return per-batch outcome counts covering every hit."""
    existing_postings = table.read()
    inserted = load_hits(hits, table, ["hit_id", "batch_id"])
    return hit_operators.count_batch_outcomes(hits, existing_postings, inserted.frame)
