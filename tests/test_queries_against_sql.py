"""Check that each query with a reference SQL statement matches DuckDB's result for that statement."""

from importlib import import_module

import pytest

from hireloom.queries import matching, matching_sql
from hireloom.queries.catalog import discover_queries
from tests.support import assert_rows_equal, records, run_sql

ORDERED_QUERIES = {
    "title_word_counts",
    "job_type_distribution",
    "skill_counts",
    "score_by_education_count",
    "language_proficiency",
    "top_majors",
}
SIZE_CHECKED_QUERIES = [
    "crawl_coverage",
    "embed_resumes",
    "load_outcomes_by_batch",
    "match_funnel_counts",
    "predict_match_scores",
    "recommend_jobs",
    "recommend_within_overlap",
    "skill_features",
    "skill_supply_demand",
    "word_overlap_pairs",
]
QUERY_SQL_PAIRS = {
    name: (query, statement)
    for name, query in discover_queries().items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


def _assert_query_matches_sql(spark, data_dir, name):
    query, statement = QUERY_SQL_PAIRS[name]
    expected = run_sql(statement, data_dir).to_pylist()
    assert expected
    assert_rows_equal(
        records(query(spark, data_dir)), expected, ordered=name in ORDERED_QUERIES
    )


@pytest.mark.parametrize("name", QUERY_SQL_PAIRS)
def test_query_matches_sql(spark, data_dir, name):
    _assert_query_matches_sql(spark, data_dir, name)


@pytest.mark.parametrize("name", SIZE_CHECKED_QUERIES)
def test_query_matches_sql_without_broadcast(spark, data_root, nothing_is_small, name):
    _assert_query_matches_sql(spark, str(data_root / "sf0.01"), name)


def test_recommend_from_files_matches_sql_with_unique_candidate_ids(spark, data_dir):
    actual = records(matching.recommend_from_files(spark, data_dir))
    record_keys, candidate_ids = zip(
        *{
            ((row["file_id"], row["record_no"]), row.pop("candidate_id"))
            for row in actual
        }
    )
    assert len(candidate_ids) == len(set(candidate_ids)) == len(set(record_keys))
    assert_rows_equal(
        actual, run_sql(matching_sql.LISTS_BY_FILE_RECORD, data_dir).to_pylist()
    )
