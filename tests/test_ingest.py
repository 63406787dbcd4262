"""Tests for pagination, normalisation and loading. The malformed responses and files are synthetic."""

import json
import os

import pytest

from hireloom.operators import landed, paging
from hireloom.plans import deliveries, ingest
from hireloom.schemas import POSTING_SCHEMA
from hireloom.sources.files import (
    read_landed_files,
    read_posting_json,
    read_resume_json,
)
from hireloom.sources.pages import make_live_source, make_replay_source
from tests.support import BASE_TIMESTAMP, assert_rows_equal, files, rows, table


def make_jobs_response(*ids):
    return json.dumps({"jobs": [{"id": job_id} for job_id in ids]})


def page(location_ord, page_no, body, status=200, crawl=1):
    search_fields = {
        "crawl_id": crawl,
        "location_ord": location_ord,
        "location": f"place {location_ord}",
    }
    return search_fields | {
        "page": page_no,
        "status": status,
        "body": body,
        "fetched_at": BASE_TIMESTAMP,
    }


def places(spark, count):
    return table(
        spark,
        "search_locations",
        [{"location_ord": n, "location": f"place {n}"} for n in range(count)],
    )


STOP_CASES = [
    (200, '{"jobs": []}', "exhausted"),
    (200, '{"jobs": null}', "exhausted"),
    (200, " {} ", "exhausted"),
    (500, make_jobs_response(9), "http_error"),
    (None, make_jobs_response(9), "http_error"),
    (200, None, "bad_body"),
    (200, "", "bad_body"),
    (200, "null", "bad_body"),
    (200, "<html>", "bad_body"),
    (200, make_jobs_response(9)[:-1], "bad_body"),
    (200, make_jobs_response(9) + " x", "bad_body"),
    (200, make_jobs_response(9) + "," + make_jobs_response(9), "bad_body"),
    (200, f"[{make_jobs_response(9)}]", "bad_body"),
    (200, "{'jobs': [{'id': 9}]}", "bad_body"),
    (200, '{"jobs": ""}', "bad_body"),
    (200, '{"jobs": {"id": 9}}', "bad_body"),
    (200, '{"jobs": [{"id": 9}, null]}', "bad_body"),
    (200, '{"jobs": [{"id": 9}, 3]}', "bad_body"),
]


def test_pagination_stops_at_first_empty_or_invalid_page(spark):
    pages_df = table(
        spark,
        "api_pages",
        [
            response
            for n, (status, body, _) in enumerate(STOP_CASES)
            for response in (
                page(n, 1, make_jobs_response(1, 2)),
                page(n, 2, body, status),
                page(n, 3, make_jobs_response(3)),
            )
        ],
    )
    coverage_df = paging.crawl_coverage(pages_df, places(spark, len(STOP_CASES)))
    expected = [(n, 1, 2, reason) for n, (_, _, reason) in enumerate(STOP_CASES)]
    assert_rows_equal(
        rows(coverage_df, "location_ord", "pages_read", "hits", "stop_reason"), expected
    )
    assert_rows_equal(
        rows(paging.extract_page_hits(pages_df), "page", "pos", "id"),
        [(1, 0, 1), (1, 1, 2)] * len(STOP_CASES),
    )


def test_handles_missing_pages_duplicate_pages_and_unsearched_locations(spark):
    page_keys = [(0, 0), (0, 1), (0, 1), (0, 2), (0, 4), (0, 2**31 - 1), (1, 2)]
    pages_df = table(
        spark,
        "api_pages",
        [
            page(location_ord, page_no, make_jobs_response(page_no))
            for location_ord, page_no in page_keys
        ],
    )
    assert_rows_equal(
        rows(paging.extract_page_hits(pages_df), "location_ord", "id"), [(0, 1), (0, 2)]
    )
    assert_rows_equal(
        rows(
            paging.crawl_coverage(pages_df, places(spark, 3)),
            "pages_read",
            "hits",
            "stop_reason",
        ),
        [(2, 2, "missing_page"), (0, 0, "missing_page"), (0, 0, "not_searched")],
    )


def test_normalises_job_to_posting_schema(spark):
    job_json = r"""{"id": "-7", "title": null, "location": "Reno", "updated": "u", "link": "l",
               "snippet": "pay \": 1.50\\", "salary": 12500000.50, "type": 3, "extra": {"a": [1e5]}}"""
    hits_df = paging.extract_page_hits(
        table(spark, "api_pages", [page(0, 1, f'{{"jobs": [{job_json}]}}')])
    )
    assert rows(hits_df, *POSTING_SCHEMA.names) == [
        (-7, None, "", "place 0", "u", "l", 'pay ": 1.50\\', "12500000.50", "", "3")
    ]


def test_only_64_bit_integers_are_valid_ids(spark):
    raw_ids = [
        2**63 - 1,
        -(2**63),
        "12",
        0,
        2**63,
        5.0,
        "5.0",
        " 5",
        "ad-5",
        "",
        None,
        True,
    ]
    hits_df = paging.extract_page_hits(
        table(spark, "api_pages", [page(0, 1, make_jobs_response(*raw_ids))])
    )
    assert [parsed_id for _, parsed_id in sorted(rows(hits_df, "pos", "id"))] == [
        2**63 - 1,
        -(2**63),
        12,
        0,
    ] + [None] * 8


def test_live_crawl_continues_after_location_failure(spark, tmp_path):
    bodies = {page_no: make_jobs_response(page_no) for page_no in (1, 2, 3)}

    def fetch_page(location, page_no, page_size):
        if location == "place 1" and page_no == 2:
            raise TimeoutError
        return (429 if location == "place 2" or page_size != 100 else 200), bodies.get(
            page_no, "{}"
        )

    write_result = ingest.crawl(
        make_live_source(fetch_page, 7, pause_seconds=0),
        places(spark, 3),
        ingest.hand_off(spark, tmp_path),
    )
    assert write_result.rows == 4
    assert_rows_equal(
        rows(write_result.frame, "crawl_id", "location_ord", "id"),
        [(7, 0, 1), (7, 0, 2), (7, 0, 3), (7, 1, 1)],
    )


def test_ingest_inserts_first_hit_per_new_id_and_is_idempotent(spark, tmp_path):
    pages = [
        page(0, 1, make_jobs_response(1, 2, 0, "")),
        page(1, 1, make_jobs_response(2, -3)),
        page(0, 1, make_jobs_response(-3), crawl=2),
    ]
    source = make_replay_source(
        table(spark, "api_pages", [*pages, page(5, 1, make_jobs_response(99))])
    )
    existing_df = table(spark, "stored_postings", [{"id": 1, "location": "old"}])
    posting_table = ingest.open_posting_table(spark, tmp_path / "table", existing_df)
    staging_table = ingest.hand_off(spark, tmp_path / "hits")

    assert (
        ingest.ingest(source, places(spark, 2), staging_table, posting_table).rows == 2
    )
    assert ingest.load_hits(staging_table.read(), posting_table).rows == 0
    assert (
        ingest.ingest(source, places(spark, 2), staging_table, posting_table).rows == 0
    )
    assert_rows_equal(
        rows(posting_table.read(), "id", "location"),
        [(1, "old"), (2, "place 0"), (-3, "place 1")],
    )


def test_backfill_reports_outcome_counts_for_all_hits(spark, tmp_path):
    hit_rows = [
        (1, 20, 5),
        (2, 10, 5),
        (3, 10, None),
        (4, 10, 0),
        (5, 20, 1),
        (6, 20, 5),
        (7, 10, -6),
    ]
    hits_df = table(
        spark,
        "posting_hits",
        [dict(zip(("hit_id", "batch_id", "id"), hit)) for hit in hit_rows],
    )
    posting_table = ingest.open_posting_table(
        spark, tmp_path, table(spark, "stored_postings", [{"id": 1}, {"id": 0}])
    )
    assert_rows_equal(
        rows(ingest.backfill(hits_df, posting_table)),
        [(10, 4, 2, 0, 1, 1), (20, 3, 0, 1, 1, 1)],
    )
    assert_rows_equal(
        rows(ingest.backfill(hits_df, posting_table)),
        [(10, 4, 2, 2, 0, 0), (20, 3, 0, 3, 0, 0)],
    )
    assert_rows_equal(rows(posting_table.read(), "id"), [(0,), (1,), (5,), (-6,)])


def test_invalid_files_are_logged_and_skipped(spark, tmp_path, caplog):
    valid_json = '[{"id": ""}, {"id": 4, "salary": 5}, {"id": "4"}, {"id": 0}, {}]'
    files_df = files(
        spark,
        "postings_json",
        [None, "", '[{"id": 8},', '{"id": 8}', '[{"id": 8}, 1]', "[]", valid_json],
    )
    validation_results = [
        row[1:]
        for row in sorted(
            rows(landed.validate_posting_files(files_df).drop("file_name"))
        )
    ]
    assert validation_results == [
        ("missing", 0, 0),
        *[("malformed", 0, 0)] * 4,
        ("ok", 0, 0),
        ("ok", 5, 2),
    ]

    posting_table = ingest.open_posting_table(spark, tmp_path)
    inserted = deliveries.load_posting_files(files_df, posting_table)
    assert rows(inserted.frame, "id", "salary", "title", "file_id", "record_no") == [
        (4, "5", None, 6, 1)
    ]
    assert "1 missing and 4 malformed" in caplog.text
    assert deliveries.load_posting_files(files_df, posting_table).rows == 0


def test_invalid_files_are_logged_when_no_file_is_valid(spark, tmp_path, caplog):
    posting_table = ingest.open_posting_table(
        spark, tmp_path, table(spark, "stored_postings", [{"id": 1}])
    )
    assert (
        deliveries.load_posting_files(
            files(spark, "postings_json", ["[", None]), posting_table
        ).rows
        == 0
    )
    assert "1 missing and 1 malformed" in caplog.text


def test_files_load_in_modification_time_order(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for mtime_offset, name in enumerate("ba"):
        (tmp_path / "in" / name).write_text(
            json.dumps([{"id": 1, "title": name}], indent=4)
        )
        os.utime(tmp_path / "in" / name, (1_700_000_000 + mtime_offset,) * 2)
    (tmp_path / "in" / "binary").write_bytes(b"\xff\xfe[")
    posting_table = ingest.open_posting_table(spark, tmp_path / "table")
    for input_dir in ("never-came", "in"):
        deliveries.load_posting_files(
            read_landed_files(spark, str(tmp_path / input_dir), "postings_json"),
            posting_table,
        )
    assert rows(posting_table.read(), "id", "title") == [(1, "b")]


def test_reads_large_json_arrays_with_or_without_schema(spark, tmp_path):
    path = tmp_path / "records.json"
    path.write_text(
        json.dumps(
            [{"\ufeffjob_position_name": "Cook", "responsibilities.1": "Stir"}] * 2,
            indent=4,
        )
    )
    resumes_df = read_resume_json(spark, str(path))
    assert (
        rows(resumes_df, "job_position_name", "responsibilities_1")
        == [("Cook", "Stir")] * 2
    )
    assert len(set(rows(resumes_df, "candidate_id"))) == 2

    path.write_text('[{"id": 3}, {"id": "", "salary": 5}]')
    assert_rows_equal(
        rows(read_posting_json(spark, str(path)), "id", "salary"),
        [(3, None), (None, "5")],
    )
    path.write_text('[{"id": 3}, {"id"')
    with pytest.raises(ValueError, match="one whole JSON value"):
        read_posting_json(spark, str(path)).collect()
