"""Test that each streaming job matches its batch result after multiple micro-batches, a restart and a replay."""

import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hireloom.operators.matching import Matcher
from hireloom.plans.ingest import open_posting_table
from hireloom.queries import ingest_sql, matching_sql, resumes_sql
from hireloom.queries.embeddings import load_default_encoder
from hireloom.schemas import CRAWLED_HIT_SCHEMA, POSTING_FIELDS, TABLE_SCHEMAS
from hireloom.sources.tables import read_table, stream_files
from hireloom.streaming import matches, postings, reports
from hireloom.streaming.batches import run_batches
from tests.support import assert_rows_equal, records, run_sql


@pytest.fixture
def interrupted(spark, data_dir, tmp_path, monkeypatch):
    """Stream a table as three files, fail the job after it processes the second micro-batch, then restart it."""

    def run(module, table_name, job):
        source = pq.read_table(f"{data_dir}/{table_name}.parquet")
        if table_name == "api_pages":
            file_indices = np.minimum(
                np.unique(source["crawl_id"], return_inverse=True)[1], 2
            )
        else:
            file_indices = np.random.default_rng(0).integers(3, size=len(source))
        (tmp_path / "landed").mkdir()
        for file_index in range(3):
            pq.write_table(
                source.filter(file_indices == file_index),
                tmp_path / "landed" / f"{file_index}.parquet",
            )
            os.utime(
                tmp_path / "landed" / f"{file_index}.parquet",
                (1_700_000_000 + file_index,) * 2,
            )
        batch_results = []

        def run_batches_with_failure(stream, process_batch, *args, **kwargs):
            def process_and_fail_once(batch_df):
                batch_results.append(process_batch(batch_df))
                if len(batch_results) == 2:
                    raise InterruptedError

            run_batches(stream, process_and_fail_once, *args, **kwargs)

        monkeypatch.setattr(module, "run_batches", run_batches_with_failure)
        stream = stream_files(
            spark,
            str(tmp_path / "landed"),
            TABLE_SCHEMAS[table_name],
            files_per_batch=1,
        )
        paths = str(tmp_path / "result"), str(tmp_path / "progress")
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            job(stream, *paths)
        result = records(job(stream, *paths))
        assert len(batch_results) == 4
        return result

    return run


def test_page_ingestion_stream_matches_batch(spark, data_dir, interrupted):
    def job(pages_df, output_path, checkpoint_path):
        table = open_posting_table(
            spark, output_path, read_table(spark, data_dir, "stored_postings")
        )
        postings.ingest_page_stream(pages_df, table, checkpoint_path)
        return table.written(CRAWLED_HIT_SCHEMA).select(*POSTING_FIELDS, "crawl_id")

    expected = run_sql(ingest_sql.INGEST_POSTINGS_STREAM, data_dir)
    assert_rows_equal(interrupted(postings, "api_pages", job), expected.to_pylist())


def test_daily_hits_stream_matches_batch(data_dir, interrupted):
    expected = run_sql(ingest_sql.DAILY_HITS_STREAM, data_dir)
    assert_rows_equal(
        interrupted(postings, "posting_hits", postings.monitor_hits),
        expected.to_pylist(),
    )


def test_resume_report_stream_matches_batch(data_dir, interrupted):
    expected = run_sql(resumes_sql.RESUME_REPORT, data_dir)
    assert_rows_equal(
        interrupted(reports, "resumes", reports.publish_reports), expected.to_pylist()
    )


def test_recommendation_stream_matches_batch(spark, data_dir, interrupted):
    static_args = read_table(spark, data_dir, "stored_postings"), Matcher(
        load_default_encoder(spark, data_dir)
    )
    actual = interrupted(
        matches,
        "resumes",
        lambda df, *paths: matches.stream_recommendations(df, *static_args, *paths),
    )
    assert_rows_equal(
        actual, run_sql(matching_sql.RECOMMEND_JOBS_STREAM, data_dir).to_pylist()
    )


def test_top_matches_stream_matches_batch(spark, data_dir, interrupted):
    static_args = read_table(spark, data_dir, "resumes"), Matcher(
        load_default_encoder(spark, data_dir)
    )
    actual = interrupted(
        matches,
        "posting_hits",
        lambda df, *paths: matches.stream_best_matches(df, *static_args, *paths),
    )
    assert_rows_equal(
        actual, run_sql(matching_sql.TOP_MATCHES_STREAM, data_dir).to_pylist()
    )
