"""Tests for converting raw CSV cells to typed records. The malformed cells are synthetic."""

import ast
import csv
import json
import re
from collections import Counter
from itertools import zip_longest
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hireloom.functions.literals import parse_literal
from hireloom.functions.text import MISSING_TOKENS
from hireloom.operators import conversion
from hireloom.plans import exports
from hireloom.queries import exports as export_queries
from hireloom.queries import market, resumes, resumes_sql
from hireloom.schemas import (
    FLAT_RESUME_FIELDS,
    GROUP_FIELDS,
    LIST_VALUED_FIELDS,
    RESUME_SCHEMA,
    RESUME_GROUPS,
)
from hireloom.sources.csv_exports import read_csv_export
from hireloom.sources.output import OutputTable
from tests.support import assert_rows_equal, records, rows, run_sql, read_records, table

pytestmark = pytest.mark.filterwarnings("ignore::SyntaxWarning")


def literal(cell):
    try:
        return ast.literal_eval(cell)
    except (SyntaxError, ValueError):
        return None


def read_cleaned_records(data_dir, table_name):
    for record in read_records(data_dir, table_name):
        yield {
            key: None if cell in MISSING_TOKENS else cell
            for key, cell in record.items()
            if key != "unnamed_0"
        }


def number(cell, numeric_type):
    pattern = r"-?\d+" if numeric_type is int else r"-?\d+(\.\d+)?(e-?\d+)?"
    return numeric_type(cell) if cell and re.fullmatch(pattern, cell) else None


def scalar(value):
    return str(value) if isinstance(value, (str, int)) else None


def inner(value):
    return (
        None
        if value in (None, [None])
        else [scalar(item) for item in (value if type(value) is list else [value])]
    )


def nested_by_hand(cells):
    for group, fields in RESUME_GROUPS.items():
        field_lists = [
            parsed if type(parsed := literal(cells[field])) is list else []
            for field in fields
        ]
        cells[group] = [
            {
                field: (inner if field in LIST_VALUED_FIELDS else scalar)(value)
                for field, value in zip(fields, entry)
            }
            for entry in zip_longest(*field_lists)
        ]
    cells["skills"] = inner(
        parsed if type(parsed := literal(cells["skills"])) is list else cells["skills"]
    )
    cells["matched_score"] = number(cells["matched_score"], float)
    return {name: cells[name] for name in ("row_no", *RESUME_SCHEMA.names)}


def reference_cast_cells(cells):
    benefits = literal(cells["benefits"])
    profile = literal(cells["company_profile"])
    return cells | {
        "job_id": number(cells["job_id"], int),
        "company_size": number(cells["company_size"], int),
        "rating": number(cells["rating"], float),
        "benefits": (
            benefits
            if type(benefits) is list
            else sorted(benefits) if type(benefits) in (set, dict) else None
        ),
        "company_profile": (
            [{"key": key, "value": scalar(profile[key])} for key in sorted(profile)]
            if type(profile) is dict
            else None
        ),
    }


def converted(spark, convert, table_name, input_column, cells, output_column):
    df = convert(
        table(
            spark,
            table_name,
            [{"row_no": n, input_column: cell} for n, cell in enumerate(cells)],
        )
    )
    return [value for (value,) in rows(df.orderBy("row_no"), output_column)]


def test_converted_resumes_match_python_reference(spark, data_dir):
    expected = map(nested_by_hand, read_cleaned_records(data_dir, "resume_cells"))
    assert_rows_equal(
        records(export_queries.convert_resumes(spark, data_dir)), expected
    )


def test_job_descriptions_and_benefit_counts_match_python_reference(spark, data_dir):
    jobs = [
        reference_cast_cells(cells)
        for cells in read_cleaned_records(data_dir, "job_description_cells")
    ]
    assert_rows_equal(
        records(export_queries.convert_job_descriptions(spark, data_dir)), jobs
    )

    sectors = [
        {entry["key"]: entry["value"] for entry in job["company_profile"] or []}.get(
            "Sector"
        )
        for job in jobs
    ]
    benefit_counts = Counter(
        (sector, benefit)
        for sector, job in zip(sectors, jobs)
        for benefit in set(job["benefits"] or [])
    )
    expected = [
        (*group_key, count, count / sectors.count(group_key[0]))
        for group_key, count in benefit_counts.items()
    ]
    assert_rows_equal(rows(market.benefits_by_sector(spark, data_dir)), expected)


def test_literal_decode_audit_matches_python_reference(spark, data_dir):
    expected = []
    for table_name, validators in (
        (
            "resume_cells",
            dict.fromkeys(("skills", *GROUP_FIELDS), lambda value: type(value) is list),
        ),
        (
            "job_description_cells",
            {"benefits": lambda value: type(value) in (set, list) or value == {}},
        ),
        (
            "job_description_cells",
            {"company_profile": lambda value: type(value) is dict},
        ),
    ):
        cleaned_records = list(read_cleaned_records(data_dir, table_name))
        for column, is_valid in validators.items():
            outcomes = Counter(
                record[column] and is_valid(literal(record[column]))
                for record in cleaned_records
            )
            expected.append(
                (table_name, column, outcomes[None], outcomes[True], outcomes[False])
            )
    assert_rows_equal(
        rows(export_queries.literal_decode_audit(spark, data_dir)), expected
    )


def test_report_from_cells_matches_report_from_converted_table(
    spark, data_dir, tmp_path
):
    export_queries.convert_resumes(spark, data_dir).write.parquet(
        str(tmp_path / "resumes.parquet")
    )
    expected = run_sql(resumes_sql.RESUME_REPORT, tmp_path).to_pylist()
    assert_rows_equal(
        records(resumes.resume_report_from_cells(spark, data_dir)), expected
    )


def test_parses_skills_cells_without_executing_code(spark, tmp_path):
    injected_code = f"open({str(tmp_path / 'ran')!r}, 'w')"
    cases = {
        "N/A": None,
        "['N/A']": ["N/A"],
        "[None]": None,
        "[]": [],
        "['a', None, 7, ['b']]": ["a", None, "7", None],
        "[['b']]": [None],
        "['a\\xa0b',\n \"it's\",]": ["a\xa0b", "it's"],
        "['a, b', '', ', ']": ["a, b", "", ", "],
        "['\\ud800']": ["?"],
        "Python and SQL": ["Python and SQL"],
        "'quoted'": ["'quoted'"],
        "['a'] * 2": ["['a'] * 2"],
        "['a": ["['a"],
        "[" * 5000: ["[" * 5000],
        injected_code: [injected_code],
    }
    assert converted(
        spark, conversion.nest_resumes, "resume_cells", "skills", cases, "skills"
    ) == [*cases.values()]
    assert not (tmp_path / "ran").exists()


@settings(max_examples=2000, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                "[",
                "]",
                ", ",
                ",",
                " ",
                "'",
                "'a'",
                "'None'",
                "None",
                '"',
                "\\",
                "\n",
                "é",
                "1",
            ]
        )
    )
)
def test_parse_literal_fast_path_matches_literal_eval(tokens):
    cell = f"[{''.join(tokens)}]"
    assert parse_literal(cell) == literal(cell)


def test_groups_are_padded_to_longest_list(spark):
    cells = {
        "degree_names": "['BSc', 'MSc']",
        "passing_years": "[2019]",
        "result_types": "prose",
        "related_skils_in_job": "[['a', None], 'b', [None], None, [], ('c',)]",
        "languages": "[None]",
        "age_requirement": "25-30",
        "matched_score": "8.5e-1",
    }
    [resume] = records(conversion.nest_resumes(table(spark, "resume_cells", [cells])))
    education = [
        (entry["degree_names"], entry["passing_years"], entry["result_types"])
        for entry in resume["education"]
    ]
    assert education == [("BSc", "2019", None), ("MSc", None, None)]
    assert [job["related_skils_in_job"] for job in resume["experience"]] == [
        ["a", None],
        ["b"],
        None,
        None,
        [],
        None,
    ]
    assert resume["languages"] == [{"languages": None, "proficiency_levels": None}]
    assert (
        resume["certifications"],
        resume["age_requirement"],
        resume["matched_score"],
    ) == ([], "25-30", 0.85)


@pytest.mark.parametrize(
    ("column", "cases"),
    [
        (
            "benefits",
            {
                "{'b', 'a', 'b'}": ["a", "b"],
                "['b', 'a', 'b']": ["b", "a", "b"],
                "{}": [],
                "{'a": None,
            },
        ),
        (
            "benefits",
            {
                "{'a', 1}": None,
                "{'a': 'b'}": None,
                "('a',)": None,
                "{['a']}": None,
                "": None,
            },
        ),
        (
            "company_profile",
            {
                "{'b': 1, 'a': None, 'b': -2}": [("a", None), ("b", "-2")],
                "{}": [],
                "{1: 'a'}": None,
            },
        ),
        (
            "company_profile",
            {"{'a': 1.5}": None, "{'a': True}": None, '{"a": "the "old" mill"}': None},
        ),
        (
            "company_size",
            {
                "-12": -12,
                "007": 7,
                "1.0": None,
                " 1": None,
                "1\n": None,
                "9" * 19: None,
            },
        ),
        (
            "rating",
            {"4": 4.0, "-.5": -0.5, "0,75": None, "inf": None, "1d": None, "nan": None},
        ),
    ],
)
def test_casts_job_description_cells(spark, column, cases):
    actual = converted(
        spark,
        conversion.type_job_descriptions,
        "job_description_cells",
        column,
        cases,
        column,
    )
    assert actual == [*cases.values()]


def test_logs_malformed_literals_and_writes_profile_as_json_object(
    spark, tmp_path, caplog
):
    cells = table(
        spark,
        "job_description_cells",
        [{"benefits": "{'a", "company_profile": "{'Sector': 'Tea'}"}],
    )
    for _ in range(2):
        exports.convert_job_descriptions(cells, tmp_path)
    [output_dir] = OutputTable(spark, tmp_path).current_paths()
    record = json.loads(
        "".join(path.read_text() for path in Path(output_dir).glob("*.json"))
    )
    assert (record["benefits"], record["company_profile"]) == (None, {"Sector": "Tea"})
    assert "1 cells of benefits are malformed" in caplog.text


@pytest.mark.parametrize("second_header", ["responsibilities", "responsibilities.1"])
def test_resume_csv_conversion_matches_cell_conversion(
    spark, data_dir, tmp_path, second_header
):
    raw_headers = {
        "job_position_name": "\ufeffjob_position_name",
        "educational_requirements": "educationaL_requirements",
        "responsibilities_1": second_header,
    }
    with open(tmp_path / "resumes.csv", "w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, lineterminator="\n")
        writer.writerow(raw_headers.get(name, name) for name in FLAT_RESUME_FIELDS)
        writer.writerows(
            map(cells.get, FLAT_RESUME_FIELDS)
            for cells in read_records(data_dir, "resume_cells")
        )
    write_result = exports.convert_csv(
        spark, "resumes_csv", str(tmp_path / "resumes.csv"), tmp_path / "out"
    )
    expected = [
        nested_by_hand(cells)
        for cells in read_cleaned_records(data_dir, "resume_cells")
    ]
    assert_rows_equal(
        records(write_result.frame),
        [{name: resume[name] for name in RESUME_SCHEMA.names} for resume in expected],
    )


@pytest.mark.parametrize(
    ("index_header", "line_end"), [("", "\n"), ("Unnamed: 0", "\r\n")]
)
def test_merged_csv_preserves_unknown_columns_and_special_characters(
    spark, tmp_path, index_header, line_end
):
    header = f"{index_header},Job Title,Pay.Band"
    lines = [
        header,
        '0,"say ""hi"",\nthen\r\ngo\\", N/A',
        '1,NA,"none"',
        "",
        "2,short",
        "3",
    ]
    (tmp_path / "jobs.csv").write_bytes(line_end.join(lines).encode())
    write_result = exports.convert_csv(
        spark, "merged_csv", str(tmp_path / "jobs.csv"), tmp_path / "out"
    )
    assert write_result.frame.columns == ["job_title", "pay_band"]
    expected = [
        ('say "hi",\nthen\r\ngo\\', " N/A"),
        (None, "none"),
        ("short", None),
        (None, None),
    ]
    assert_rows_equal(rows(write_result.frame), expected)


def test_csv_export_requires_matching_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b",Company,Location\n0,Inn,Here\n")
    (tmp_path / "b.csv").write_bytes(b",Company,Location\r\n0,Mill,There\r\n")
    cells = read_csv_export(spark, str(tmp_path))
    assert_rows_equal(
        rows(cells, "company", "location"), [("Inn", "Here"), ("Mill", "There")]
    )
    (tmp_path / "c.csv").write_bytes(b",Location,Company\n0,Yonder,Farm\n")
    with pytest.raises(ValueError, match="another header"):
        read_csv_export(spark, str(tmp_path))
