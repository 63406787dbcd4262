"""End-to-end tests for every CLI command, chained as a scheduler would run them."""

import json

import pytest
from pyspark.errors import AnalysisException

from hireloom.cli import main
from hireloom.queries import ingest_sql, market_sql, matching_sql, resumes_sql
from hireloom.sources.tables import read_postings, open_table
from tests.support import assert_rows_equal, records, rows, run_sql

ENCODER_ARGS = "--token-vectors {data}/token_vectors.parquet"
STREAM_ARGS = "--table {out} --checkpoint {tmp}/progress"
POSTINGS_ARGS = "--start-from {data}/stored_postings.parquet"
CRAWL_ARGS = "--locations {data}/search_locations.parquet --pages {data}/api_pages.parquet --hand-off {tmp}/hits"
POSTING_TABLE_SQL = f"SELECT * EXCLUDE (is_new) FROM ({ingest_sql.INGEST_POSTINGS})"


@pytest.fixture
def run(spark, data_root, tmp_path):
    def run_commands(*commands, read="out"):
        paths = {
            "data": data_root / "sf0.001",
            "tmp": tmp_path,
            "out": tmp_path / "out",
        }
        for command in commands:
            main([arg.format(**paths) for arg in command.split()])
        return open_table(spark, str(tmp_path / read))

    return run_commands


@pytest.mark.parametrize(
    ("commands", "statement"),
    [
        (
            [f"ingest {CRAWL_ARGS} {POSTINGS_ARGS} --table {{out}}"] * 2,
            POSTING_TABLE_SQL,
        ),
        (
            [
                f"crawl {CRAWL_ARGS}",
                f"load --hand-off {{tmp}}/hits {POSTINGS_ARGS} --table {{out}}",
            ],
            POSTING_TABLE_SQL,
        ),
        (
            [
                f"stream-pages --files {{data}}/api_pages.parquet {POSTINGS_ARGS} {STREAM_ARGS}"
            ],
            POSTING_TABLE_SQL,
        ),
        (
            [f"stream-hit-counts --files {{data}}/posting_hits.parquet {STREAM_ARGS}"],
            ingest_sql.DAILY_HITS_STREAM,
        ),
        (
            [
                "market-report --postings {data}/stored_postings.parquet --table {tmp}/ca --as-of 2024-03-31 --out {out}"
            ],
            market_sql.REGIONAL_MARKET_REPORT,
        ),
        (
            [
                "recommend --postings {data}/posting_hits.* --resumes {data}/resumes.* --out {out} "
                + ENCODER_ARGS
            ],
            matching_sql.RECOMMEND_JOBS,
        ),
        (
            [
                f"stream-recommend --files {{data}}/resumes.parquet --postings {{data}}/stored_* {ENCODER_ARGS} {STREAM_ARGS}"
            ],
            matching_sql.RECOMMEND_JOBS_STREAM,
        ),
        (
            [
                f"stream-matches --files {{data}}/posting_hits.parquet --resumes {{data}}/resumes.* {ENCODER_ARGS} {STREAM_ARGS}"
            ],
            matching_sql.TOP_MATCHES_STREAM,
        ),
        (["query --name top_skills --data {data} --out {out}"], resumes_sql.TOP_SKILLS),
    ],
    ids=lambda value: value[-1].split()[0] if isinstance(value, list) else "",
)
def test_command_output_matches_reference_sql(run, data_root, commands, statement):
    assert_rows_equal(
        records(run(*commands)), run_sql(statement, data_root / "sf0.001").to_pylist()
    )


def test_resume_csv_to_reports_and_predictions(run, tmp_path):
    (tmp_path / "resumes_csv").mkdir()
    (tmp_path / "resumes_csv" / "a.csv").write_text(
        "skills,matched_score\n" + "['SQL'],0.9\n['Tea'],0.1\n" * 10
    )
    summary_df = run("convert-delivery --files {tmp} --out {out}", read="out/accounts")
    assert rows(summary_df, "status", "records_written") == [("converted", 20)]
    skills_df = run(
        "convert --kind resumes_csv --files {tmp}/resumes_csv --out {tmp}/json",
        "load-resume-csv --files {tmp}/resumes_csv --table {tmp}/resumes",
        "resume-report --resumes {tmp}/resumes --out {tmp}/reports",
        read="reports/Top_Skills",
    )
    assert rows(skills_df) == [("SQL", 10), ("Tea", 10)]
    predictions_df = run(
        "train --resumes {tmp}/resumes --model {tmp}/model --epochs 1",
        "predict --resumes {tmp}/resumes --model {tmp}/model --out {tmp}/predicted",
        read="predicted",
    )
    assert (
        predictions_df.count() == 20
        and len(set(rows(predictions_df, "prediction"))) == 2
    )


@pytest.mark.parametrize("suffix", ["", ".json"], ids=["loaded", "direct"])
def test_json_files_to_recommendations(run, tmp_path, suffix):
    resume = {
        "\ufeffjob_position_name": "Chef",
        "skills": [],
        "career_objective": None,
        "responsibilities.1": "Stir",
    }
    (tmp_path / "resumes.json").write_text(
        json.dumps([resume | {"matched_score": 0.6}])
    )
    (tmp_path / "postings.json").write_text(
        json.dumps([{"id": n, "title": "Chef"} for n in (3, 1, 2)])
    )
    input_args = (
        f"--postings {{tmp}}/postings{suffix} --resumes {{tmp}}/resumes{suffix}"
    )
    recommendations_df = run(
        "load-posting-files --files {tmp}/postings.json --table {tmp}/postings",
        "load-resume-files --files {tmp}/resumes.json --table {tmp}/resumes",
        f"recommend {input_args} {ENCODER_ARGS} --min-score 0.5 --list-length 2 --out {{out}}",
    )
    assert_rows_equal(rows(recommendations_df, "rank", "id"), [(1, 1), (2, 2)])


@pytest.fixture
def resume_csv(tmp_path):
    lines = (
        f"['SQL'],Data Engineer,sql,{0.9 if row_no % 2 else 0.1}\n"
        for row_no in range(30)
    )
    (tmp_path / "resumes.csv").write_text(
        "skills,job_position_name,career_objective,matched_score\n" + "".join(lines)
    )
    return "--files {tmp}/resumes.csv"


@pytest.mark.parametrize("form", ["", "/0*/*.json"], ids=["folder", "files"])
def test_train_reads_all_converted_records(run, resume_csv, form):
    convert_command = f"convert --kind resumes_csv {resume_csv} --out {{tmp}}/json"
    stepwise_df = run(
        convert_command,
        f"train --resumes {{tmp}}/json{form} --model {{tmp}}/model --epochs 1 --out {{out}}",
    )
    assert sorted(rows(stepwise_df, "candidate_id")) == [
        (candidate_id,) for candidate_id in range(30)
    ]
    combined_df = run(
        f"convert-and-train {resume_csv} --work {{tmp}}/work --epochs 1 --out {{tmp}}/both",
        read="both",
    )
    assert_rows_equal(
        rows(combined_df, "row_no", "split", "matched_score", "prediction"),
        rows(stepwise_df),
    )
    assert set(rows(combined_df, "num_features", "active_features")) == {(1, 1)}


@pytest.mark.parametrize("form", ["", "/0*/*.json"], ids=["folder", "files"])
def test_recommend_reads_all_crawled_records(
    spark, run, resume_csv, data_root, tmp_path, form
):
    search_args = CRAWL_ARGS.partition(" --hand-off")[0]
    combined_df = run(
        f"crawl-and-recommend {search_args} {resume_csv} {ENCODER_ARGS} --work {{tmp}} --out {{tmp}}/both",
        read="both",
    )
    hits_df = read_postings(spark, f"{tmp_path}/hits{form}")
    assert hits_df.count() == len(
        run_sql(ingest_sql.CRAWL_POSTINGS, data_root / "sf0.001")
    )
    standalone_df = run(
        f"recommend --postings {{tmp}}/hits{form} --resumes {{tmp}}/resumes{form} {ENCODER_ARGS} --out {{out}}"
    )
    assert_rows_equal(rows(standalone_df), rows(combined_df))
    assert set(rows(combined_df, "row_no")) == {(row_no,) for row_no in range(1, 30, 2)}


def test_stream_reports_publishes_reports(run):
    command = "stream-reports --files {data}/resumes.parquet --out {out} --checkpoint {tmp}/progress"
    assert run(command, read="out/Top_Skills").count() == 5


def test_train_fails_with_clear_error_without_resumes(run, capsys):
    with pytest.raises(SystemExit):
        run("train --model {out}")
    assert "--resumes" in capsys.readouterr().err
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run("train --resumes {tmp}/absent --model {out}")
