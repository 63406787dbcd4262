"""Test the text queries against their reference SQL, on empty tables and under shuffle output loss."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from hireloom.llm import queries, queries_sql
from tests.support import assert_rows_equal, records, rows, run_sql

QUERY_SQL_PAIRS = [
    (queries.url_verdicts, queries_sql.URL_VERDICTS_SQL),
    (queries.nearest_vectors, queries_sql.NEAREST_VECTORS_SQL),
    (queries.boilerplate_free_texts, queries_sql.BOILERPLATE_FREE_TEXTS_SQL),
]
ALL_QUERIES = [
    *(query for query, _ in QUERY_SQL_PAIRS),
    queries.quality_scores,
    queries.benchmark_contamination,
    queries.page_texts,
    queries.language_model_scores,
    queries.token_digests,
    queries.near_duplicates,
    queries.toxicity_scores,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def empty_dir(data_root, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty")
    for name in ("documents", "labels", "benchmark", "pages", "embeddings"):
        pq.write_table(
            pq.read_table(data_root / "sf0.001" / f"{name}.parquet")[:0],
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.mark.parametrize(
    "query, statement",
    QUERY_SQL_PAIRS,
    ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS],
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    assert_rows_equal(
        records(query(spark, data_dir)), run_sql(statement, data_dir).to_pylist()
    )


@pytest.mark.parametrize("query", ALL_QUERIES)
def test_empty_tables_return_no_rows(spark, empty_dir, query):
    assert rows(query(spark, empty_dir)) == []


@pytest.mark.parametrize(
    "query", [queries.near_duplicates, queries.benchmark_contamination]
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, data_root, request, query
):
    input_dir = str(data_root / "sf0.001")
    expected = rows(query(spark, input_dir))
    request.getfixturevalue("losing_shuffles")
    assert_rows_equal(rows(query(spark, input_dir)), expected)
