"""Streaming ingestion and monitoring of the posting feed."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType

from hireloom.operators.hits import daily_hits, get_new_postings
from hireloom.operators.joins import find_existing_keys
from hireloom.operators.paging import ARRIVAL_ORDER, extract_page_hits
from hireloom.runtime import materialize
from hireloom.schemas import LONG, STRING, build_struct
from hireloom.sources.output import OutputTable
from hireloom.streaming.batches import run_batches

log = logging.getLogger(__name__)

DAILY_HITS = build_struct(
    fetch_day=DateType(), location=STRING, hits=LONG, invalid_ids=LONG
)


def ingest_page_stream(
    pages: DataFrame, table: OutputTable, checkpoint: str, every: str | None = None
) -> None:
    """Insert new postings from a stream of search pages. All pages of a crawl must arrive together.

    IDs must be unique across all history, which a watermark cannot guarantee, so the table is the only
    deduplication state.
    """

    def insert_new_postings(batch_df: DataFrame) -> None:
        hits = materialize(extract_page_hits(batch_df))
        inserted_count = table.append_batch(
            get_new_postings(
                hits, find_existing_keys(table.read(), hits, "id"), ARRIVAL_ORDER
            )
        )
        log.info("Inserted %d new postings.", inserted_count)

    run_batches(pages, insert_new_postings, checkpoint, every=every)


def monitor_hits(
    hits: DataFrame, path: str, checkpoint: str, every: str | None = None
) -> DataFrame:
    """Maintain and return a table of hit and invalid ID counts per day and location.

    Data can arrive arbitrarily late, so there is no watermark. The state is one row of counts per day and location.
    """
    table = OutputTable(
        hits.sparkSession, path, DAILY_HITS, key=("fetch_day", "location")
    )
    run_batches(
        daily_hits(hits),
        table.append_batch,
        checkpoint,
        output_mode="update",
        every=every,
    )
    return table.read()
