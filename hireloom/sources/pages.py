"""Live and replay sources of posting search responses for crawls."""

import logging
import time
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from hireloom.functions.json_records import load_strict
from hireloom.runtime import materialize
from hireloom.schemas import PAGE_SCHEMA

# Maps search locations (location_ord, location) to rows with PAGE_SCHEMA.
PageSource = Callable[[DataFrame | None], DataFrame]
# Takes a location, a page number and a page size, and returns the HTTP status and the body.
PageFetcher = Callable[[str, int, int], tuple[int | None, str | None]]


def make_replay_source(pages: DataFrame) -> PageSource:
    """Create a source that replays stored responses for the requested locations, or all responses if given ``None``."""
    return lambda locations: (
        pages
        if locations is None
        else pages.join(locations, "location_ord", "left_semi")
    )


def make_live_source(
    fetch: PageFetcher,
    crawl_id: int,
    page_size: int = 100,
    pause_seconds: float = 1.0,
    max_connections: int = 8,
) -> PageSource:
    """Create a source that calls the search API from the executors using ``fetch``.

    To limit the request rate, at most ``max_connections`` locations are fetched concurrently, with a pause
    between pages. A call that raises is recorded with a null status and stops pagination for that location only.
    """
    arrow_schema = to_arrow_schema(PAGE_SCHEMA)

    def fetch_location_pages(location_row: dict) -> Iterator[pa.RecordBatch]:
        for page in count(1):
            try:
                status, body = fetch(location_row["location"], page, page_size)
            except Exception:
                logging.getLogger(__name__).exception(
                    "Page %d of %s failed.", page, location_row["location"]
                )
                status, body = None, None
            response = {
                "page": page,
                "status": status,
                "body": body,
                "fetched_at": datetime.now(timezone.utc),
            }
            yield pa.RecordBatch.from_pylist(
                [{"crawl_id": crawl_id, **location_row, **response}], arrow_schema
            )
            if status != 200 or not _has_jobs(body):
                return
            time.sleep(pause_seconds)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for location_row in batch.to_pylist():
                yield from fetch_location_pages(location_row)

    def fetch_pages(locations: DataFrame) -> DataFrame:
        # API responses are nondeterministic, so materialize them to prevent refetching on recomputation.
        partitioned_df = locations.select("location_ord", "location").repartition(
            max_connections
        )
        return materialize(partitioned_df.mapInArrow(fetch_partition, PAGE_SCHEMA))

    return fetch_pages


def _has_jobs(body: str | None) -> bool:
    payload = load_strict(body)
    return (
        isinstance(payload, dict)
        and isinstance(payload.get("jobs"), list)
        and len(payload["jobs"]) > 0
    )
