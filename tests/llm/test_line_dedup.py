"""Test boilerplate removal based on the fraction of a site's pages that contain each line."""

import pytest

from hireloom.llm.line_dedup import drop_site_boilerplate
from tests.llm.support import documents
from tests.support import assert_rows_equal, rows

# Each case is an input document and its expected output: (doc_id, source, text, cleaned text, dropped line count).
CASES = [
    (0, "a", "menu\nfirst\n\n menu\r\nend", "first\n\nend", 2),
    (1, "a", "second\n\nmenu", "second\n", 1),
    (None, "a", "menu", "", 1),
    (3, "a", None, None, 0),
    (4, "a", "echo\n\necho\necho", "echo\n\necho\necho", 0),
    *(
        (10 + i, "half", text, text, 0)
        for i, text in enumerate(["menu", "menu", "menu", "", "", ""])
    ),
    *((20 + i, "tiny", "menu", "menu", 0) for i in range(2)),
    *[(30, None, "copied\nrow", "", 2)] * 3,
]


@pytest.mark.parametrize("broadcast", [True, False])
def test_drops_only_lines_above_per_site_ratio(spark, request, broadcast):
    if not broadcast:
        request.getfixturevalue("nothing_is_small")
    docs_df = spark.createDataFrame(
        [case[:3] for case in CASES], "doc_id long, source string, text string"
    )
    assert_rows_equal(
        rows(drop_site_boilerplate(docs_df, max_ratio=0.5)),
        [case[:2] + case[3:] for case in CASES],
    )


def test_counting_duplicates_once_preserves_content_and_detects_boilerplate(spark):
    texts = ["story\nmenu"] * 40 + [
        "one\nmenu\nfoot",
        "two\nmenu\nfoot",
        "three\nfoot",
        None,
    ]
    cleaned_df = drop_site_boilerplate(
        documents(spark, texts, source="a"), max_ratio=0.5, count_copies=False
    )
    assert_rows_equal(
        rows(cleaned_df, "doc_id", "text"),
        list(enumerate(["story"] * 40 + ["one", "two", "three", None])),
    )


def test_handles_very_long_pages_and_column_name_collisions(spark):
    boilerplate = "\n".join(map(str, range(60_000)))
    extra_columns = {
        "source": "a",
        "page": 1,
        "lines": 2,
        "dropped": 3,
        "site": 4,
        "dropped_lines": 5,
    }
    cleaned_df = drop_site_boilerplate(
        documents(spark, [f"{boilerplate}\nown {i}" for i in range(3)], **extra_columns)
    )
    assert_rows_equal(
        rows(cleaned_df), [(i, f"own {i}", "a", 1, 2, 3, 4, 60_000) for i in range(3)]
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(drop_site_boilerplate(documents(spark, [], source="a"))) == []
