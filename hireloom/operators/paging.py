"""Parse paginated search responses into postings.

A search is one location in one crawl. Its valid pages run from page 1 up to, but not including, the
first page that is missing, failed or contains no jobs.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.functions.evaluation import once
from hireloom.functions.json_text import has_null, parse_json_strict, quote_fractions
from hireloom.functions.text import whole_number
from hireloom.operators.joins import skew_aware_join
from hireloom.operators.numbering import with_running_total
from hireloom.operators.tiles import (
    JOIN_TILE_LIMITS,
    materialize_salted,
    tile_cross_join,
)
from hireloom.runtime import (
    LITERAL_SHARE,
    broadcast_if_small,
    collect_if_small,
    materialize,
)
from hireloom.schemas import CRAWLED_HIT_SCHEMA

SEARCH_KEYS = ["crawl_id", "location_ord"]
ARRIVAL_ORDER = (*SEARCH_KEYS, "page", "pos")

# Maps each posting field to its key in the search service's response.
RESPONSE_KEYS = {
    "id": "id",
    "title": "title",
    "company": "company",
    "date": "updated",
    "url": "link",
    "description": "snippet",
    "salary": "salary",
    "source": "source",
    "type": "type",
}


def _classify_response(envelope: Column) -> Column:
    return (
        F.when(~F.col("status").eqNullSafe(200), "http_error")
        .when(envelope.isNull() | has_null(envelope["jobs"]), "bad_body")
        .when(F.array_size(envelope["jobs"]) > 0, "ok")
        .otherwise("exhausted")
    )


def _get_page_outcomes(pages: DataFrame) -> DataFrame:
    """Return one narrow row per received or expected page, with its status, ``outcome``, ``hits`` and ``copies``.

    Each page also emits placeholder rows for page 1 and the next page. A page with only placeholders is
    missing, so gaps are detected by aggregation and a long search is never sorted in a single task.
    """
    envelope = parse_json_strict(F.col("body"), "struct<jobs: array<struct<>>>")
    parsed = pages.select(
        *SEARCH_KEYS, "page", "status", once(envelope).alias("envelope")
    ).withColumns(
        {
            "outcome": _classify_response(F.col("envelope")),
            "hits": F.array_size("envelope.jobs"),
        }
    )
    expected_pages_sql = "stack(3, bigint(page), struct(status, outcome, hits), page + 1L, NULL, 1L, NULL) AS (page, seen)"
    return (
        parsed.selectExpr(*SEARCH_KEYS, expected_pages_sql)
        .filter("page >= 1")
        .groupBy(*SEARCH_KEYS, "page")
        .agg(
            F.expr("max(seen.status) AS status"),
            F.expr("coalesce(max(seen.outcome), 'missing_page') AS outcome"),
            F.expr("max(seen.hits) AS hits"),
            F.expr("count(seen.outcome) AS copies"),
        )
    )


def _find_stop_pages(outcomes: DataFrame) -> DataFrame:
    """Return each search's stop page, stop reason and the page range that contains duplicates."""
    return outcomes.groupBy(*SEARCH_KEYS).agg(
        F.expr("min(page) FILTER (WHERE outcome != 'ok') AS stop_page"),
        F.expr("min_by(outcome, page) FILTER (WHERE outcome != 'ok') AS stop_reason"),
        F.expr("coalesce(min(page) FILTER (WHERE copies > 1), 0) AS first_repeat"),
        F.expr("coalesce(max(page) FILTER (WHERE copies > 1), 0) AS last_repeat"),
    )


def _get_valid_pages(pages: DataFrame) -> DataFrame:
    """Return the deduplicated valid pages. If the stop pages can be broadcast, only duplicate ranges are shuffled."""
    stop_pages = broadcast_if_small(
        _find_stop_pages(_get_page_outcomes(pages)).drop("stop_reason")
    )
    successful_pages = pages.filter("status = 200 AND page >= 1").select(
        *SEARCH_KEYS, "page", "location", "body"
    )
    valid_pages = skew_aware_join(successful_pages, stop_pages, SEARCH_KEYS).filter(
        "page < stop_page"
    )
    # The first predicate is pushed down to stop_pages, so with no duplicates Spark prunes that branch and its scan.
    in_duplicate_range = F.expr(
        "last_repeat > 0 AND page BETWEEN first_repeat AND last_repeat"
    )
    return valid_pages.filter(~in_duplicate_range).union(
        valid_pages.filter(in_duplicate_range).dropDuplicates([*SEARCH_KEYS, "page"])
    )


def extract_page_hits(pages: DataFrame) -> DataFrame:
    """Return one row per job on a valid page, with its arrival order and the ten posting fields.

    Jobs are parsed as maps so that a missing key becomes '' while a JSON null stays null. The location is
    the one that was searched, not the one given in the job.
    """
    jobs = F.from_json(
        quote_fractions(F.col("body")), "jobs array<map<string, string>>"
    )["jobs"]
    field_exprs = [
        f"IF(map_contains_key(job, '{key}'), job['{key}'], '') AS {name}"
        for name, key in RESPONSE_KEYS.items()
    ]
    return (
        _get_valid_pages(pages)
        .select(
            *SEARCH_KEYS, "page", "location", F.posexplode(jobs).alias("pos", "job")
        )
        .selectExpr(*ARRIVAL_ORDER, "location", *field_exprs)
        .withColumn("id", whole_number(F.col("id")))
        .select(*CRAWLED_HIT_SCHEMA.names)
    )


def _build_planned_searches(crawls: DataFrame, locations: DataFrame) -> DataFrame:
    """Cross join crawls with locations."""
    search_locations = locations.select("location_ord", "location")
    collected = collect_if_small(search_locations, LITERAL_SHARE)
    if collected is None:
        return tile_cross_join(
            materialize_salted(crawls),
            materialize_salted(search_locations),
            JOIN_TILE_LIMITS,
        ).join()
    locations_literal = F.from_json(
        F.lit(json.dumps(collected.to_pylist())),
        f"array<{search_locations.schema.simpleString()}>",
    )
    return crawls.select("crawl_id", F.inline(locations_literal))


def crawl_coverage(pages: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the valid page count, hit count and pagination stop reason for each crawl and location."""
    outcomes = materialize(_get_page_outcomes(pages))
    searches = (
        skew_aware_join(outcomes, _find_stop_pages(outcomes), SEARCH_KEYS)
        .groupBy(*SEARCH_KEYS, "stop_page", "stop_reason")
        .agg(F.expr("sum(hits) FILTER (WHERE page < stop_page) AS hits"))
    )
    return (
        _build_planned_searches(pages.select("crawl_id").distinct(), locations)
        .join(searches, SEARCH_KEYS, "left")
        .selectExpr(
            *SEARCH_KEYS,
            "location",
            "coalesce(stop_page - 1, 0) AS pages_read",
            "coalesce(hits, 0) AS hits",
            "coalesce(stop_reason, 'not_searched') AS stop_reason",
        )
    )


def build_request_log(
    pages: DataFrame, locations: DataFrame, crawls: DataFrame
) -> DataFrame:
    """Return one row per request for each of the ``crawls`` and each location, up to and including the stop page.

    ``outcome`` is 'ok' or the stop reason, and ``hits_so_far`` is the crawl's running total across locations.
    """
    outcomes = materialize(_get_page_outcomes(pages))
    requested_pages = skew_aware_join(
        outcomes, _find_stop_pages(outcomes), SEARCH_KEYS
    ).filter("page <= stop_page")
    requests = (
        _build_planned_searches(crawls.select("crawl_id").distinct(), locations)
        .join(requested_pages, SEARCH_KEYS, "left")
        .selectExpr(
            *SEARCH_KEYS,
            "int(coalesce(page, 1)) AS page",
            "location",
            "status",
            "coalesce(outcome, 'missing_page') AS outcome",
            "IF(outcome = 'ok', bigint(hits), 0) AS hits",
        )
    )
    return with_running_total(
        requests, "crawl_id", ["location_ord", "page"], "hits", "hits_so_far"
    )
