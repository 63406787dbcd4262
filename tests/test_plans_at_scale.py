"""Tests that physical plans scale to large and skewed tables."""

import re

import pytest

from hireloom.operators import hits, paging, sketches
from hireloom.operators.joins import skew_aware_join, find_existing_keys
from hireloom.operators.numbering import with_running_total
from hireloom.queries.catalog import discover_queries
from hireloom.sources.tables import read_table


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df):
    df.collect()
    return get_executed_plan(df).split("== Initial Plan ==")[0]


@pytest.fixture
def kilobytes_are_large(settings, nothing_is_small):
    settings(
        shuffle_partitions=32,
        adaptive_skewJoin_skewedPartitionThresholdInBytes="4k",
        adaptive_advisoryPartitionSizeInBytes="4k",
        adaptive_coalescePartitions_minPartitionSize="1k",
        adaptive_skewJoin_skewedPartitionFactor=2,
    )


def test_skew_aware_join_splits_hot_key_when_joining_aggregates(
    spark, kilobytes_are_large
):
    skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, -1, id) AS key"
    )
    counts_df = skewed_df.groupBy("key").count()
    assert "skew=true" in get_final_plan(
        skew_aware_join(skewed_df, counts_df, ["key"]).groupBy("key", "count").max("id")
    )
    assert "skew=true" not in get_final_plan(
        skewed_df.join(counts_df, "key").groupBy("key", "count").max("id")
    )


def test_skewed_crawl_uses_skew_join_and_no_window(spark, kilobytes_are_large):
    pages_df = spark.range(9000, numPartitions=8).selectExpr(
        "IF(id < 3000, -1, id) AS crawl_id",
        "0L AS location_ord",
        "'here' AS location",
        "int(IF(id < 3000, id + 1, 1)) AS page",
        "200 AS status",
        "to_json(struct(array(struct(id, md5(string(id)) AS title)) AS jobs)) AS body",
    )
    hits_df = paging.extract_page_hits(pages_df)
    assert "skew=true" in get_final_plan(hits_df) and "Window" not in get_executed_plan(
        hits_df
    )
    assert hits_df.count() == 9000


def test_duplicate_ids_are_partially_aggregated_before_shuffle(spark, nothing_is_small):
    hits_df = spark.range(1000).selectExpr("id AS hit_id", "id % 2 AS id")
    plan = get_executed_plan(
        hits.get_new_postings(hits_df, spark.range(5, 9), ["hit_id"])
    )
    assert re.search(r"(?s)LeftAnti.*Exchange hashpartitioning.*partial_min_by", plan)


def test_key_lookup_for_small_batch_does_not_shuffle_table(spark, settings):
    settings(autoBroadcastJoinThreshold=-1)
    assert "hashpartitioning" not in get_executed_plan(
        find_existing_keys(spark.range(10**12), spark.range(5), "id")
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("top_degrees", "education:array<struct<degree_names:string>>"),
        (
            "score_by_education_count",
            "education:array<struct<degree_names:string>>,matched_score:double",
        ),
        ("title_word_counts", "title:string,location:string"),
        (
            "objective_fit",
            "candidate_id:bigint,career_objective:string,responsibilities_1:string",
        ),
        (
            "predict_match_scores",
            "candidate_id:bigint,skills:array<string>,skills_required:string",
        ),
    ],
)
def test_scan_prunes_unused_columns(spark, data_root, settings, name, columns):
    settings(maxMetadataStringLength=1000)
    assert f"ReadSchema: struct<{columns}>" in get_executed_plan(
        discover_queries()[name](spark, str(data_root / "sf0.001"))
    )


def test_score_filter_is_pushed_down_to_scan(spark, data_root):
    plan = get_executed_plan(
        discover_queries()["prepare_candidates"](spark, str(data_root / "sf0.001"))
    )
    assert "GreaterThan(matched_score,0.85)" in plan


@pytest.mark.parametrize(
    "name",
    ["embed_resumes", "predict_match_scores", "skill_gaps", "posting_file_check"],
)
def test_row_wise_queries_have_no_shuffle_and_at_most_one_python_eval(
    spark, data_root, name
):
    plan = get_executed_plan(
        discover_queries()[name](spark, str(data_root / "sf0.001"))
    )
    assert "Exchange" not in plan and plan.count("EvalPython") <= 1


def test_only_repeated_successful_pages_are_shuffled(spark, data_root, settings):
    settings(autoBroadcastJoinThreshold=-1, maxMetadataStringLength=1000)
    plan = get_executed_plan(
        paging.extract_page_hits(read_table(spark, data_root / "sf0.001", "api_pages"))
    )
    _, shuffle_subplan = plan.split("Exchange hashpartitioning")
    assert "first_repeat" in shuffle_subplan
    assert plan.count("FileScan") == plan.count("EqualTo(status,200)")


def test_sketch_merge_avoids_single_task_bottleneck(spark, data_root):
    hits_df = read_table(spark, data_root / "sf0.001", "posting_hits")
    assert re.search(
        r"hashpartitioning\(location#\d+, group#",
        get_executed_plan(sketches.estimate_distinct_by_location(hits_df)),
    )
    assert "SinglePartition" not in get_executed_plan(
        sketches.find_frequent_title_words(hits_df)
    )


def test_running_total_is_correct_when_hot_key_spans_partitions(spark, settings):
    settings(adaptive_coalescePartitions_enabled=False)
    amounts_df = spark.range(600).selectExpr(
        "id", "IF(id < 400, 7, id % 10) AS key", "id % 5 AS amount"
    )
    result_df = with_running_total(amounts_df, "key", ["id"], "amount", "total")
    expected_df = amounts_df.selectExpr(
        "*", "sum(amount) OVER (PARTITION BY key ORDER BY id)"
    )
    assert sorted(result_df.select("id", "key", "amount", "total").collect()) == sorted(
        expected_df.collect()
    )
