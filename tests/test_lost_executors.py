"""Test that results stay correct when shuffle output is repeatedly lost, as happens on executor failure."""

import pytest

from tests.support import assert_rows_equal, records, run_sql
from tests.test_queries_against_sql import QUERY_SQL_PAIRS


@pytest.mark.parametrize(
    "name",
    [
        "ingest_postings",
        "refresh_recommendations",
        "skill_features",
        "word_overlap_pairs",
    ],
)
def test_result_is_unchanged_after_shuffle_output_loss(
    spark, data_root, losing_shuffles, name
):
    query, statement = QUERY_SQL_PAIRS[name]
    data_dir = str(data_root / "sf0.01")
    assert_rows_equal(
        records(query(spark, data_dir)), run_sql(statement, data_dir).to_pylist()
    )
