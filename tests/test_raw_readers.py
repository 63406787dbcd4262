"""Tests for the CSV and JSON readers against the standard library. All malformed and crafted inputs are synthetic."""

import csv
import json
import os
import random

import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as examples
from hypothesis import strategies as st

from hireloom.operators import conversion, landed
from hireloom.plans import deliveries
from hireloom.sources.csv_exports import read_csv_export
from hireloom.sources.files import (
    read_landed_files,
    read_posting_json,
    read_resume_json,
)
from tests.support import assert_rows_equal, files, rows, table

CELLS = st.text('a,"\r\n é\\', max_size=30)


@given(
    st.lists(st.tuples(CELLS, CELLS, CELLS), min_size=30, max_size=60),
    st.sampled_from(["\n", "\r\n"]),
)
@examples(
    max_examples=5,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
def test_csv_round_trips_across_input_splits(
    spark, tmp_path, settings, input_rows, line_terminator
):
    input_rows = [
        *input_rows,
        ("a\r", "N/A\r", "z\r"),
        ("\r", "", ""),
        ('"\n\n' * 300, "x", ""),
    ]
    with open(tmp_path / "cells.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_terminator).writerows(
            [("A", "B\nb", "C"), *input_rows]
        )
    settings(files_maxPartitionBytes=200)
    result_df = read_csv_export(spark, str(tmp_path / "cells.csv"), numbered=True)
    assert result_df.columns == ["row_no", "a", "b_b", "c"]
    assert sorted(rows(result_df)) == [
        (row_no, *record) for row_no, record in enumerate(input_rows)
    ]


def test_csv_preserves_unescaped_quotes_and_numbers_rows_across_files(spark, tmp_path):
    (tmp_path / "1.csv").write_bytes(b'\na,b\n5" disk,"x"y"\n\r\n"",1')
    (tmp_path / "2.csv").write_bytes(b"a,b\r\nlast\r\n")
    result_df = read_csv_export(spark, str(tmp_path), numbered=True)
    assert_rows_equal(
        rows(result_df), [(0, '5" disk', 'xy"'), (1, "", "1"), (2, "last", None)]
    )


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ("a,b\n1,2,3\n", "longer than the header"),
        ('a,b\n1,"cut\noff', "inside a quoted cell"),
        ("\n", "no header"),
    ],
)
def test_malformed_csv_is_rejected(spark, tmp_path, content, complaint):
    (tmp_path / "cells.csv").write_text(content)
    with pytest.raises(Exception, match=complaint):
        read_csv_export(spark, str(tmp_path)).select("b").collect()


def test_json_validation_matches_stdlib_parser(spark):
    def is_array_of_objects(text):
        try:
            return type(parsed := json.loads(text)) is list and all(
                type(record) is dict for record in parsed
            )
        except ValueError:
            return False

    rng = random.Random(0)
    fragments = [
        "[",
        "]",
        "{",
        "}",
        ",",
        ":",
        " ",
        '"',
        '"x":',
        '"found":',
        "1",
        "null",
        '{"id":1}',
        '[{"id":1}]',
    ]
    texts = [
        '[{"id":1}]],"x":[1',
        '[{"id":1}]},"found":{"x":[]',
        '[],"x":[]',
        "[]}}",
        '[{"id":1}] []',
    ]
    for _ in range(6000):
        parts = ["[", '{"id":', "1", "}", ",", "{}", "]"]
        for _ in range(rng.randrange(4)):
            start = rng.randrange(len(parts) + 1)
            parts[start : start + rng.randrange(2)] = rng.choices(
                fragments, k=rng.randrange(4)
            )
        texts.append("".join(parts))
    statuses = dict(
        rows(
            landed.validate_posting_files(files(spark, "postings_json", texts)),
            "file_id",
            "status",
        )
    )
    assert [
        text
        for file_id, text in enumerate(texts)
        if (statuses[file_id] == "ok") != is_array_of_objects(text)
    ] == []


def test_reads_all_records_from_json_arrays_and_json_lines(spark, tmp_path):
    (tmp_path / "indented.json").write_text(
        json.dumps([{"id": 1}, {"id": 2}], indent=1)
    )
    (tmp_path / "flat [1].json").write_text(json.dumps([{"id": 3}, {"id": 4}]))
    (tmp_path / "lines 100%.json").write_text(
        '{"id": 5}\n\n{"id": 6, "title": "Chef"}\n'
    )
    for reader in (read_posting_json, read_resume_json):
        assert sorted(rows(reader(spark, str(tmp_path)), "id")) == [
            (n,) for n in range(1, 7)
        ]


@pytest.mark.parametrize(
    "content",
    ['{"id": 1} {"id": 2}', '[\n{"id": 1}]\n[\n{"id": 2}]', '{"id": 1}\n{"id"'],
)
def test_partially_parseable_json_is_rejected(spark, tmp_path, content):
    (tmp_path / "postings.json").write_text(content)
    with pytest.raises(ValueError, match="neither JSON Lines"):
        read_posting_json(spark, str(tmp_path))


def test_oversized_integer_nulls_only_its_own_array_element(spark):
    cells_df = table(
        spark, "resume_cells", [{"row_no": 0, "skills": f"['SQL', 0x{'f' * 4000}]"}]
    )
    assert rows(conversion.nest_resumes(cells_df), "skills") == [(["SQL", None],)]


def test_redelivered_resume_file_is_loaded_once(spark, tmp_path):
    (tmp_path / "resumes.json").write_text("[{}, {}]")
    for mtime in (1_700_000_000, 1_700_000_060):
        os.utime(tmp_path / "resumes.json", (mtime, mtime))
        files_df = read_landed_files(
            spark, str(tmp_path / "resumes.json"), "resumes_json"
        )
        assert deliveries.load_resume_files(files_df, tmp_path / "table").count() == 2
