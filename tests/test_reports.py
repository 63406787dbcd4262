"""Tests for market and resume reports on handwritten rows, and for sketch error bounds."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from hireloom.functions.dates import parse_utc_timestamp
from hireloom.operators import market, resume_stats, sketches, skills
from hireloom.plans import reports
from hireloom.queries import ingest, resumes
from hireloom.sources.tables import open_table
from tests.support import assert_rows_equal, rows, read_records, table


def postings(spark, column, values):
    return table(
        spark,
        "stored_postings",
        [{"id": n, column: value} for n, value in enumerate(values)],
    )


def test_region_filter_matches_literal_name_or_exact_code(spark):
    matching = ["California", "ca", "Baja CALIFORNIA"]
    non_matching = ["Los Angeles, CA", "CA ", "CA\n", "CALİFORNİA", "", None]
    assert_rows_equal(
        rows(
            market.filter_by_region(
                postings(spark, "location", matching + non_matching)
            ),
            "id",
        ),
        [(0,), (1,), (2,)],
    )
    postings_df = postings(
        spark, "location", ["Washington D.C.", "Washington DxCx", "(d", "\\E"]
    )
    assert_rows_equal(
        rows(market.filter_by_region(postings_df, "ton D.C.", "(D"), "id"), [(0,), (2,)]
    )


def test_dates_parse_strictly_and_in_utc(spark):
    cases = {
        "2024-03-01": datetime(2024, 3, 1),
        "2024-02-29T23:59:59.9999999": datetime(2024, 2, 29, 23, 59, 59),
        "2024-02-29T20:00:00-08:00": datetime(2024, 3, 1, 4),
        "2024-03-01T05:00:00.5+05:30": datetime(2024, 2, 29, 23, 30),
        "2024-03-10T02:30:00Z": datetime(2024, 3, 10, 2, 30),
    }
    invalid_dates = [
        "2023-02-29",
        "2024-3-1",
        "2024-03-01 10:00:00",
        "2024-03-01T24:00:00",
        "2024-03-01Z",
        "2024-03-01\n",
    ]
    cases |= dict.fromkeys([*invalid_dates, "", None])
    parsed_df = postings(spark, "date", cases).select(
        "date", parse_utc_timestamp(F.col("date"))
    )
    assert dict(rows(parsed_df)) == cases


def test_filter_recent_includes_cutoff_and_future_dates(spark):
    postings_df = postings(
        spark,
        "date",
        ["2024-03-01T00:00:00", "2024-02-29T23:59:59", "2031-04-05", "3 days ago"],
    )
    as_of = datetime(2024, 3, 31, 2, tzinfo=timezone(timedelta(hours=2)))
    assert_rows_equal(
        rows(market.filter_recent(postings_df, as_of), "id"), [(0,), (2,)]
    )


def test_weekly_trend_treats_missing_week_as_zero(spark):
    dates = [
        "2024-01-01",
        "2024-01-07",
        "2024-01-07T23:00:00-01:00",
        "2024-01-22",
        "junk",
    ]
    assert_rows_equal(
        rows(market.compute_weekly_trend(postings(spark, "date", dates))),
        [
            (None, date(2024, 1, 1), 2, 2),
            (None, date(2024, 1, 8), 1, -1),
            (None, date(2024, 1, 22), 1, 1),
        ],
    )


def test_null_and_blank_are_distinct_values(spark):
    types_df = postings(spark, "type", ["Full-time", "Full-time", "", None, " "])
    assert rows(market.count_by_job_type(types_df)) == [
        ("Full-time", 2),
        (" ", 1),
        (None, 1),
    ]
    titles_df = postings(spark, "title", ["b", "a", "a", None, ""])
    assert rows(market.get_top_companies(titles_df)) == [
        (1, None, 5, ["", "a", "b", None])
    ]
    words_df = postings(spark, "title", ["a  b\tc"] * 5 + ["a ", None])
    assert rows(market.title_word_counts(words_df)) == [("", 6), ("a", 6)]


def test_new_region_overwrites_stored_postings(spark, tmp_path):
    postings_df = postings(spark, "location", ["California", "TX"])
    reports.store_regional_postings(postings_df, tmp_path)
    reports.build_regional_market_report(
        postings_df, tmp_path, datetime(2024, 1, 1), "Texas", "TX"
    )
    assert rows(open_table(spark, str(tmp_path)), "location") == [("TX",)]


def test_null_counts_toward_top_majors_limit(spark):
    counts = {None: 9, "N/A": 8, "a": 7, "b": 6, "c": 5, "d": 4}
    entries = [
        {"major_field_of_studies": major}
        for major, count in counts.items()
        for _ in range(count)
    ]
    resumes_df = table(spark, "resumes", [{"education": entries}])
    assert rows(resume_stats.top_majors(resumes_df), "major") == [
        ("N/A",),
        ("a",),
        ("b",),
        ("c",),
    ]
    assert rows(resume_stats.top_majors(resumes_df, exclude=["N/A"]), "major") == [
        ("a",),
        ("b",),
        ("c",),
        ("d",),
    ]


def test_publish_overwrites_reports_and_skips_empty_ones(spark, tmp_path, caplog):
    resumes_df = table(
        spark,
        "resumes",
        [{"skills": ["a", "b", "b"], "languages": [{"languages": "Hindi"}]}],
    )
    reports.publish_resume_reports(resumes_df, tmp_path)
    assert {path.name for path in tmp_path.iterdir()} == {
        "Top_Skills",
        "Top_Language_Known",
    }
    assert rows(open_table(spark, str(tmp_path / "Top_Skills"))) == [("b", 2), ("a", 1)]
    assert "'Major Field of Study' is empty" in caplog.text
    republished_df = reports.publish_resume_reports(
        table(spark, "resumes", [{"skills": ["c"]}]), tmp_path
    )
    assert rows(republished_df) == [("Top Skills", "c", 1)]


def test_failing_report_does_not_block_other_reports(spark, tmp_path):
    with pytest.raises(ExceptionGroup, match="2 of 5"):
        reports.publish_resume_reports(
            table(spark, "resumes", [{"skills": ["a"]}]).drop("languages"), tmp_path
        )
    assert rows(reports.ReportStore(spark, tmp_path).read()) == [("Top Skills", "a", 1)]


def test_skills_match_whole_consecutive_tokens_anywhere_in_description(spark):
    resume = {
        "skills": ["C", "C++", "c++", "Data Model", "数据", None],
        "skills_required": "C\n\nC\nData",
    }
    descriptions = [
        "C++, c++ and DATA-model",
        "filler " * 5000 + "data",
        "model data, c#",
        "\N{KELVIN SIGN}数据c",
        None,
    ]
    result_df = skills.compute_supply_and_demand(
        table(spark, "resumes", [resume]), postings(spark, "description", descriptions)
    )
    expected = [
        ("C", 1, 1, 1),
        ("C++", 1, 0, 1),
        ("c++", 1, 0, 1),
        ("Data Model", 1, 0, 1),
        ("Data", 0, 1, 3),
    ]
    assert_rows_equal(rows(result_df), [*expected, ("数据", 1, 0, 0)])


def test_distinct_estimates_are_within_five_percent(spark, data_dir):
    hits = read_records(data_dir, "posting_hits")
    actual = rows(ingest.distinct_postings_approx(spark, data_dir))
    assert len(actual) == len({hit["location"] for hit in hits}) + 1
    for location, count, *estimates in actual:
        location_hits = [hit for hit in hits if location in (None, hit["location"])]
        assert count == len(location_hits)
        for field, estimate in zip(("id", "company"), estimates):
            exact_count = len({hit[field] for hit in location_hits} - {None, 0, ""})
            assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def test_finds_frequent_words_when_cardinality_exceeds_sketch_capacity(spark):
    title_expr = "concat('rare', id, ' w', CAST(1000 / (id % 1000 + 1) AS int), IF(id % 3 = 0, ' ', '')) AS title"
    hits_df = spark.range(100_000).selectExpr(title_expr)
    exact_counts = Counter(
        word for (text,) in rows(hits_df) for word in text.split(" ")
    )
    estimates = dict(rows(sketches.find_frequent_title_words(hits_df)))
    total = exact_counts.total()
    assert {
        word for word, count in exact_counts.items() if count >= 0.002 * total
    } <= set(estimates)
    assert all(
        exact_counts[word] >= 0.001 * total >= abs(count - exact_counts[word])
        for word, count in estimates.items()
    )


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    scores = defaultdict(list)
    for resume in read_records(data_dir, "resumes"):
        if (
            resume["matched_score"] is not None
            and resume["matched_score"] == resume["matched_score"]
        ):
            scores[resume["job_position_name"]].append(resume["matched_score"])
    actual = rows(resumes.score_quantiles_approx(spark, data_dir))
    assert len(actual) == len(scores)
    for position, count, *estimates in actual:
        assert count == len(scores[position])
        for quantile, estimate in zip((0.5, 0.9), estimates):
            assert estimate in scores[position]
            assert (
                sum(score < estimate for score in scores[position])
                <= (quantile + 0.01) * count + 1
            )
            assert (
                sum(score <= estimate for score in scores[position])
                >= (quantile - 0.01) * count - 1
            )
