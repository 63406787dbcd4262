"""Tests for ingesting landed CSV and resume files. The malformed files are synthetic."""

import csv
import io
import json
import random

from hireloom.functions.text import MISSING_TOKENS
from hireloom.operators import landed
from hireloom.plans import deliveries
from hireloom.queries import exports
from hireloom.schemas import RESUME_SCHEMA, RESUME_GROUPS
from hireloom.sources.output import OutputTable
from tests.support import assert_rows_equal, files, rows, read_records


def reference_parse_csv(content):
    """Parse CSV text into rows with Python's csv module. Return None if it is malformed."""
    *parsed_rows, last_row = [
        row
        for row in csv.reader(io.StringIO(f"{content or ''}\nend", newline=""))
        if row
    ]
    return (
        parsed_rows
        if last_row == ["end"]
        and parsed_rows
        and max(map(len, parsed_rows)) == len(parsed_rows[0])
        else None
    )


def reference_parse_cells(file_id, content):
    header, *data_rows = reference_parse_csv(content) or [[]]
    header = [name.replace("\ufeff", "") for name in header]
    for column_no, name in enumerate(header):
        if name == "responsibilities.1" or (
            name == "responsibilities" and header.index(name) < column_no
        ):
            name = "responsibilities_1"
        for record_no, record in enumerate(
            data_rows if name not in ("", "Unnamed: 0") else []
        ):
            cell = record[column_no] if column_no < len(record) else ""
            yield file_id, record_no, column_no, name, (
                None if cell in MISSING_TOKENS else cell
            )


def test_landed_csv_matches_python_csv_reader(spark, data_dir):
    csv_files = [
        file
        for file in read_records(data_dir, "landed_files")
        if file["kind"].endswith("_csv")
    ]
    expected_cells = [
        cell
        for file in csv_files
        for cell in reference_parse_cells(file["file_id"], file["content"])
    ]
    assert_rows_equal(rows(exports.csv_scan(spark, data_dir)), expected_cells)

    expected_summary = []
    for file in csv_files:
        parsed_rows = reference_parse_csv(file["content"])
        status = (
            "missing"
            if file["content"] is None
            else "converted" if parsed_rows else "malformed"
        )
        expected_summary.append(
            (
                file["file_id"],
                file["kind"],
                status,
                len(parsed_rows) - 1 if parsed_rows else 0,
            )
        )
    assert_rows_equal(
        rows(exports.convert_export_files(spark, data_dir)), expected_summary
    )


def test_random_and_large_csv_inputs_match_python_csv_reader(spark):
    rng = random.Random(0)
    tokens = ['"', '""', ",", "\n", "\r\n", "a", " ", "\\", "é", "😀", "NA", '","']
    contents = [
        "a,,b,c\n" + "".join(rng.choices(tokens, k=rng.randrange(14)))
        for _ in range(3000)
    ]
    contents += [
        None,
        "",
        "\n\r\n",
        "a",
        '\n\na\n""',
        'a\n"' + 'x""\n' * 30_000 + '"',
        "a,b\n" + "1,2\n" * 5000,
    ]
    cells_df = landed.explode_csv_cells(
        landed.parse_csv_files(files(spark, "merged_csv", contents))
    )
    assert_rows_equal(
        rows(cells_df),
        [cell for file in enumerate(contents) for cell in reference_parse_cells(*file)],
    )


def test_converts_files_with_mixed_schemas_and_overwrites_on_rerun(spark, tmp_path):
    merged_contents = [
        ",Job Title,Company\n0,Cook,N/A\n",
        "Company,Shift,Job Title,Shift\nInn,late,Host\n",
        'Job Title\nA\n"B',
    ]
    resume_contents = [
        "responsibilities,\ufeffjob_position_name,responsibilities\n['Stir'],Chef,Taste"
    ]
    files_df = files(spark, "merged_csv", merged_contents).union(
        files(spark, "resumes_csv", resume_contents)
    )
    for _ in range(2):
        summary_df = deliveries.convert_export_files(files_df, str(tmp_path))
    assert_rows_equal(
        rows(summary_df, "status", "records_written"),
        [("converted", 1)] * 3 + [("malformed", 0)],
    )

    job_table, resume_table = (
        OutputTable(spark, tmp_path / kind, file_format="json")
        for kind in ("merged_csv", "resumes_csv")
    )
    job_rows = rows(job_table.read(), "job_title", "company", "other_columns.shift")
    assert_rows_equal(job_rows, [("Cook", None, None), ("Host", "Inn", "late")])
    assert rows(
        resume_table.read(),
        "experience.responsibilities",
        "job_position_name",
        "responsibilities_1",
    ) == [(["Stir"], "Chef", "Taste")]


def test_loaded_resumes_match_source_files(spark, data_dir):
    expected = []
    for file in read_records(data_dir, "landed_files"):
        try:
            parsed_records = (
                json.loads(file["content"] or "", parse_int=str)
                if file["kind"] == "resumes_json"
                else []
            )
        except ValueError:
            continue
        for record_no, record in enumerate(parsed_records):
            resume = {
                key.strip("\ufeff").lower().replace(".", "_"): value
                for key, value in record.items()
            }
            for group, fields in RESUME_GROUPS.items():
                entries = resume.get(group)
                resume[group] = entries and [
                    (
                        None
                        if entry is None
                        else {name: entry.get(name) for name in fields}
                    )
                    for entry in entries
                ]
            expected.append(
                (file["file_id"], record_no, *map(resume.get, RESUME_SCHEMA.names))
            )
    loaded_df = exports.load_resume_files(spark, data_dir)
    assert_rows_equal(rows(loaded_df.drop("candidate_id")), expected)
    assert len(
        set(rows(loaded_df.filter("candidate_id IS NOT NULL"), "candidate_id"))
    ) == len(expected)


def test_type_mismatches_become_null(spark):
    content = """[{"ADDRESS": {"town": "x"}, "career_objective": true, "age_requirement": 25.50, "matched_score": 1,
                   "skills": ["a", 2, ["b"], null], "languages": ["x", {"languages": 3}], "education": "x"},
                  {"matched_score": "0.9", "skills": "a"}]"""
    resumes_df = landed.explode_file_records(
        landed.parse_resume_files(
            files(spark, "resumes_json", [content, '[{"a": NaN}]'])
        )
    )
    expected_languages = [None, {"languages": "3", "proficiency_levels": None}]
    columns = (
        "address",
        "career_objective",
        "age_requirement",
        "matched_score",
        "skills",
        "languages",
        "education",
    )
    assert_rows_equal(
        rows(resumes_df, *columns),
        [
            (
                None,
                None,
                "25.50",
                1.0,
                ["a", "2", None, None],
                expected_languages,
                None,
            ),
            (None,) * 7,
        ],
    )


def test_candidate_ids_are_stable_across_reruns_and_incremental_loads(spark, tmp_path):
    def load_resumes(*contents):
        loaded_df = deliveries.load_resume_files(
            files(spark, "resumes_json", contents), tmp_path
        )
        return sorted(rows(loaded_df, "file_id", "record_no", "candidate_id"))

    initial_rows = load_resumes("[{}, {}]", "[{}")
    assert len(initial_rows) == 2 and load_resumes("[{}, {}]", "[{}") == initial_rows
    updated_rows = load_resumes("[{}, {}]", "[{}]", "[{}, {}]")
    assert (
        updated_rows[:2] == initial_rows
        and len({candidate_id for _, _, candidate_id in updated_rows})
        == len(updated_rows)
        == 5
    )


def test_inferred_types_widen_across_files(spark):
    contents = [
        '[{"a": 1, "b": 1, "c": 1, "d": true, "e": true, "F.1": [[{"g": null, "h": 9223372036854775808}]]}]',
        '[{"a": -2, "b": 1.0, "c": "1", "d": false, "e": 0, "i": [], "j": 1e3}]',
        '[{"a": "cut off"}',
    ]
    assert_rows_equal(
        rows(landed.infer_json_paths(files(spark, "resumes_json", contents))),
        [
            ("a", "bigint", 2),
            ("b", "double", 2),
            ("c", "string", 2),
            ("d", "boolean", 2),
            ("e", "string", 2),
            ("F.1[][]/h", "double", 1),
            ("j", "double", 1),
        ],
    )
