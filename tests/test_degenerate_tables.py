"""Test that every query handles empty tables and rows with only their key columns populated."""

import shutil

import pyarrow.parquet as pq
import pytest

from hireloom.queries.catalog import discover_queries
from tests.support import (
    BASE_TIMESTAMP,
    make_arrow_table,
    assert_rows_equal,
    records,
    run_sql,
)
from tests.test_queries_against_sql import QUERY_SQL_PAIRS

QUERIES_REQUIRING_LABELS = {
    "train_match_model",
    "convert_and_train",
    "training_loss_history",
    "tune_match_model",
    "linear_match_baseline",
}
FILE_KINDS = (
    "postings_json",
    "resumes_json",
    "resumes_csv",
    "merged_csv",
    "descriptions_csv",
)
MINIMAL_ROWS = {
    "search_locations": [{"location_ord": 0, "location": "California"}],
    "api_pages": [
        {
            "crawl_id": 1,
            "location": "California",
            "location_ord": 0,
            "page": 1,
            "fetched_at": BASE_TIMESTAMP,
        }
    ],
    "posting_hits": [
        {
            "hit_id": 1,
            "batch_id": 1,
            "fetched_at": BASE_TIMESTAMP,
            "location": "California",
        }
    ],
    "stored_postings": [{"id": 1}, {"id": -2}],
    "resumes": [
        {
            "candidate_id": n,
            "submitted_at": BASE_TIMESTAMP,
            "matched_score": 0.9 if n else None,
        }
        for n in range(-6, 6)
    ],
    "resume_cells": [
        {"row_no": n, "matched_score": "0.9" if n else None} for n in range(-6, 6)
    ],
    "merged_job_cells": [{"row_no": 1}],
    "job_description_cells": [{"row_no": 1}],
    "landed_files": [
        {"file_id": n, "kind": kind, "file_name": kind, "landed_at": BASE_TIMESTAMP}
        for n, kind in enumerate(FILE_KINDS)
    ],
}


@pytest.fixture(scope="module", params=["empty", "bare"])
def degenerate(request, tmp_path_factory, data_root):
    data_dir = tmp_path_factory.mktemp(request.param)
    for table_name in ("token_vectors", "model_weights"):
        shutil.copyfile(
            data_root / "sf0.001" / f"{table_name}.parquet",
            data_dir / f"{table_name}.parquet",
        )
    for table_name, minimal_rows in MINIMAL_ROWS.items():
        pq.write_table(
            make_arrow_table(
                table_name, minimal_rows if request.param == "bare" else []
            ),
            data_dir / f"{table_name}.parquet",
        )
    return request.param, str(data_dir)


@pytest.mark.parametrize("name", discover_queries())
def test_query_handles_degenerate_tables(spark, degenerate, name):
    scenario, data_dir = degenerate
    query = discover_queries()[name]
    if scenario == "empty" and name in QUERIES_REQUIRING_LABELS:
        with pytest.raises(ValueError, match="finite matched_score"):
            query(spark, data_dir)
        return
    actual = records(query(spark, data_dir))
    if name in QUERY_SQL_PAIRS:
        assert_rows_equal(
            actual, run_sql(QUERY_SQL_PAIRS[name][1], data_dir).to_pylist()
        )
