"""Test queries on small tables against hand-computed results."""

import json
import logging
import math
from datetime import timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from hireloom.operators import paging, suggestions
from hireloom.operators.tiles import TileLimits
from hireloom.plans import ingest
from hireloom.queries.catalog import discover_queries
from hireloom.sources.pages import make_live_source
from tests.support import (
    BASE_TIMESTAMP,
    SCHEMAS,
    make_arrow_table,
    assert_rows_equal,
    rows,
    read_records,
    table,
)

# 'x' and 'y' are orthogonal; 'k' has cosine similarity 0.6 with 'x' and 0.8 with 'y'.
TOKEN_VECTORS = [
    {"token": "x", "vector": [1, 0]},
    {"token": "y", "vector": [0, 1]},
    {"token": "k", "vector": [3, 4]},
]
# This network predicts 0.25 + max(0, (1 if the candidate has SQL) - (0.5 if Go is required)).
MODEL_WEIGHTS = [
    dict(zip(("layer", "kind", "name", "weights"), row))
    for row in (
        (1, "held", "SQL", [1]),
        (1, "required", "Go", [-0.5]),
        (1, "bias", "bias", [0]),
        (2, "unit", "0", [1]),
        (2, "bias", "bias", [0.25]),
    )
]
CANDIDATES = [
    {
        "matched_score": 0.9,
        "job_position_name": "Head Chef",
        "career_objective": "x",
        "skills": ["x"],
    },
    {
        "matched_score": 1.0,
        "job_position_name": "Host",
        "career_objective": "y",
        "responsibilities_1": "k",
    },
    {
        "matched_score": 0.85,
        "job_position_name": "Cook",
        "career_objective": "k",
        "skills": ["SQL"],
    },
]
POSTINGS = [
    {"id": 1, "title": "Head Chef", "company": "Inn", "description": "k"},
    {"id": 2, "title": "Chef Host", "description": "x"},
    {"id": 3, "title": "chef Cook", "company": "Inn", "description": None},
]


@pytest.fixture
def query(spark, tmp_path):
    """Run a query on the given tables, defaulting each row's first column to its zero-based index."""

    def run(query_name, **tables):
        for table_name, input_rows in (
            {"token_vectors": TOKEN_VECTORS, "model_weights": MODEL_WEIGHTS} | tables
        ).items():
            indexed_rows = [
                {SCHEMAS[table_name].names[0]: index} | record
                for index, record in enumerate(input_rows)
            ]
            pq.write_table(
                make_arrow_table(table_name, indexed_rows),
                tmp_path / f"{table_name}.parquet",
            )
        return discover_queries()[query_name](spark, str(tmp_path))

    return run


def test_prepare_candidates(query):
    resumes = [
        {
            "matched_score": 0.86,
            "job_position_name": "ÉCRIVAIN ",
            "skills": ["a", None, "", "a"],
        },
        {"matched_score": 0.9, "career_objective": " Go "},
        {"matched_score": 1.0, "job_position_name": "", "skills": []},
        *({"matched_score": score} for score in (0.85, math.nan, None)),
    ]
    expected = [
        (0, "écrivain ", "a  a", None, None, 0.86),
        (1, "unknown position", "", " Go ", None, 0.9),
        (2, "", "", None, None, 1.0),
    ]
    assert_rows_equal(rows(query("prepare_candidates", resumes=resumes)), expected)


def test_skill_gaps(query):
    resumes = [
        {"skills": ["a", None, "B "], "skills_required": "b\n\na\nB\nb\nc"},
        {"skills_required": "a"},
        {},
    ]
    expected = [(0, 4, ["B", "b", "c"], 0.25), (1, 1, ["a"], 0.0), (2, 0, [], None)]
    assert_rows_equal(rows(query("skill_gaps", resumes=resumes)), expected)


def test_long_skill_requires_full_phrase_match(query, either_route):
    skill = " ".join(f"w{i}" for i in range(1000))
    texts = [
        f"{skill} and {skill}",
        skill.replace("w999", "other"),
        "w0 w1 w2 w3",
        "W0, w1",
    ]
    resumes = [{"skills": [skill, "w0 w1", "w0 w1 w2 w3"]}]
    postings = [{"description": text} for text in texts]
    result_df = query("skill_supply_demand", resumes=resumes, stored_postings=postings)
    assert_rows_equal(
        rows(result_df, "skill", "postings"),
        [(skill, 1), ("w0 w1", 4), ("w0 w1 w2 w3", 3)],
    )


def test_top_companies_by_location(query):
    postings = [
        {"location": "CA", "company": company} for company in (*"abcdefghij", None)
    ]
    postings += [
        {"location": "CA", "company": "z", "title": title}
        for title in ("Chef", "Chef", None)
    ]
    postings += [{"company": None}, {"company": ""}]
    expected = [
        ("CA", 1, "z", 3, 2),
        *(("CA", rank, company, 1, 1) for rank, company in enumerate("abcdefghi", 2)),
    ]
    result_df = query("top_companies_by_location", stored_postings=postings)
    assert_rows_equal(
        rows(result_df), [*expected, (None, 1, "", 1, 1), (None, 2, None, 1, 1)]
    )


def test_score_by_education_count(query):
    input_rows = [
        (None, 0.25),
        ([], 0.75),
        ([None], math.nan),
        ([{}, None], 0.5),
        ([{}, {}], None),
        ([{}] * 3, 0.6),
    ]
    resumes = [
        {"education": education, "matched_score": score}
        for education, score in input_rows
    ]
    assert rows(query("score_by_education_count", resumes=resumes)) == [
        (3, 0.6),
        (0, 0.5),
        (2, 0.5),
        (1, None),
    ]


def test_experience_rows(query):
    resumes = [
        {
            "address": "Here",
            "experience": [{"positions": "Chef"}, None, {"positions": "Chef"}],
        }
    ]
    result_df = query("experience_rows", resumes=[*resumes, {"experience": []}, {}])
    columns = (
        "candidate_id",
        "entry_no",
        "address",
        "experience.positions",
        result_df["experience"].isNull(),
    )
    expected = [
        (0, 0, "Here", "Chef", False),
        (0, 1, "Here", None, True),
        (0, 2, "Here", "Chef", False),
    ]
    assert_rows_equal(rows(result_df, *columns), expected)


def test_unified_job_catalog(query):
    result_df = query(
        "unified_job_catalog",
        stored_postings=[
            {
                "title": "N/A",
                "company": "",
                "type": "Full",
                "date": "soon",
                "description": "Stir",
            }
        ],
        merged_job_cells=[
            {
                "job_title": "Chef",
                "company": "N/A",
                "location": " N/A",
                "work_type": "Part",
            }
        ],
        job_description_cells=[
            {"job_title": "", "posting_date": "May", "job_description": "Taste"}
        ],
    )
    expected = [
        ("stored_postings", 0, "N/A", "", None, "Full", "soon", "Stir"),
        ("merged_job_cells", 0, "Chef", None, " N/A", "Part", None, None),
        ("job_description_cells", 0, None, None, None, None, "May", "Taste"),
    ]
    assert_rows_equal(rows(result_df), expected)


def test_match_model_error(query):
    resumes = [
        {
            "job_position_name": "Chef",
            "skills": ["SQL", "SQL"],
            "skills_required": "Go\nGo",
            "matched_score": 0.25,
        },
        {
            "job_position_name": "Chef",
            "skills": ["sql"],
            "skills_required": "Go",
            "matched_score": 0.25,
        },
        {"skills": ["SQL"], "matched_score": 0.25},
        {"job_position_name": "Host", "matched_score": math.inf},
    ]
    assert_rows_equal(
        rows(query("match_model_error", resumes=resumes)),
        [("Chef", 2, 0.125), (None, 1, 1.0)],
    )


def test_recommend_within_overlap(query):
    result_df = query(
        "recommend_within_overlap", resumes=CANDIDATES, stored_postings=POSTINGS
    )
    expected = [
        (0, 1, 2, "chef host", "", 0.8),
        (0, 2, 1, "head chef", "Inn", 0.48),
        (1, 1, 2, "chef host", "", 0.16),
    ]
    assert_rows_equal(rows(result_df), expected)


def test_top_candidates_per_posting(query):
    result_df = query(
        "top_candidates_per_posting", resumes=CANDIDATES, stored_postings=POSTINGS
    )
    expected = [
        (1, 1, 0, 0.48),
        (1, 2, 1, 0.48),
        (2, 1, 0, 0.8),
        (2, 2, 1, 0.16),
        (3, 1, 1, 0.16),
        (3, 2, 0, 0.0),
    ]
    assert_rows_equal(rows(result_df), expected)


def test_recommend_by_predicted_score(query):
    result_df = query(
        "recommend_by_predicted_score", resumes=CANDIDATES, stored_postings=POSTINGS
    )
    assert_rows_equal(rows(result_df), [(2, 1, 3, "chef cook", "Inn", 0.0, 1.25)])


def test_company_exposure(query):
    hits = [*POSTINGS, POSTINGS[0], POSTINGS[0] | {"location": "Elsewhere"}]
    result_df = query("company_exposure", resumes=CANDIDATES, posting_hits=hits)
    assert_rows_equal(rows(result_df), [("Inn", 4, 2, 1, 0.48), ("", 2, 2, 1, 0.48)])


def test_crawl_and_recommend(query):
    jobs = [
        {"id": 0, "title": "Chef", "snippet": "k"},
        {"title": "Chef", "snippet": "x"},
        {"id": 7, "title": "Host"},
    ]
    result_df = query(
        "crawl_and_recommend",
        search_locations=[{"location": "Here"}],
        api_pages=[
            {
                "location_ord": 0,
                "page": 1,
                "status": 200,
                "body": json.dumps({"jobs": jobs * 2}),
            }
        ],
        resume_cells=[
            {"job_position_name": "Chef", "skills": "['x']", "matched_score": cell}
            for cell in ("0,9", "1")
        ],
    )
    assert_rows_equal(
        rows(result_df), [(1, 1, None, "chef", "", 0.4), (1, 2, 0, "chef", "", 0.24)]
    )


def test_evaluate_recommender(query):
    input_rows = [
        ("A", "x", 0.9),
        ("A", "k", 0.95),
        ("A", "k", 0.2),
        ("A", "y", 0.1),
        (None, "x", 0.5),
        ("B", "x", None),
    ]
    resumes = [
        {
            "job_position_name": name,
            "responsibilities_1": "x",
            "career_objective": objective,
            "matched_score": score,
        }
        for name, objective, score in input_rows
    ]
    expected = [
        ("position", "A", 4, 2, 3.5 / 4, 3 / math.sqrt(4.5 * 5)),
        ("position", None, 1, 0, None, None),
        ("all", None, 5, 2, 4 / 6, 5 / math.sqrt(9 * 10)),
    ]
    assert_rows_equal(rows(query("evaluate_recommender", resumes=resumes)), expected)


def test_posting_history(query):
    later = BASE_TIMESTAMP + timedelta(hours=1)
    input_rows = [
        (later, "Chef", None),
        (BASE_TIMESTAMP, None, "Chef"),
        (BASE_TIMESTAMP, None, "Chef"),
        (later, None, "Chef"),
    ]
    hits = [
        {"id": 5, "fetched_at": ts, "title": title, "company": company}
        for ts, title, company in input_rows
    ]
    hits += [
        {"id": posting_id, "fetched_at": BASE_TIMESTAMP} for posting_id in (6, 0, None)
    ]
    result_df = query(
        "posting_history",
        posting_hits=[hit | {"location": str(n)} for n, hit in enumerate(hits)],
    )
    expected = [
        (5, 1, None, BASE_TIMESTAMP, later, 2, []),
        (5, 2, "Chef", later, later, 1, ["title", "company"]),
        (5, 3, None, later, None, 1, ["title", "company"]),
        (6, 1, None, BASE_TIMESTAMP, None, 1, []),
    ]
    assert_rows_equal(
        rows(
            result_df,
            "id",
            "version",
            "title",
            "valid_from",
            "valid_to",
            "hits",
            "changed_fields",
        ),
        expected,
    )


def test_suggest_target_positions(query, either_route):
    resumes = [
        {"job_position_name": "A", "skills_required": "Go", "skills": ["SQL"]},
        {"job_position_name": "A"},
    ]
    expected = [(0, 1, "A", None, 1.25, False), (0, 2, "A", "Go", 0.75, True)]
    expected += [(1, 1, "A", "Go", 0.25, False), (1, 2, "A", None, 0.25, True)]
    assert_rows_equal(
        rows(query("suggest_target_positions", resumes=resumes)), expected
    )


def test_tiled_suggestions_match_brute_force_scoring(spark, data_dir, monkeypatch):
    monkeypatch.setattr(suggestions, "_SIDES", TileLimits(20, 100))
    resumes, weight_rows = (
        read_records(data_dir, name) for name in ("resumes", "model_weights")
    )
    weights = {
        (row["layer"], row["kind"], row["name"]): np.array(row["weights"])
        for row in weight_rows
    }
    distinct_positions = {
        (resume["job_position_name"], resume["skills_required"]) for resume in resumes
    }
    positions = sorted(
        (pair for pair in distinct_positions if pair[0] is not None),
        key=lambda p: (p[0], p[1] is None, p[1]),
    )

    def sum_skill_weights(kind, skills):
        return sum(
            (weights.get((1, kind, skill), 0) for skill in set(skills)), np.zeros(64)
        )

    required_sums = np.array(
        [
            sum_skill_weights("required", filter(None, (text or "").split("\n")))
            for _, text in positions
        ]
    )
    expected = []
    for resume in resumes:
        outputs = (
            required_sums
            + sum_skill_weights("held", resume["skills"] or [])
            + weights[1, "bias", "bias"]
        )
        for layer in range(2, 6):
            weight_matrix = np.array(
                [weights[layer, "unit", str(unit)] for unit in range(outputs.shape[1])]
            )
            outputs = (
                np.maximum(outputs, 0) @ weight_matrix + weights[layer, "bias", "bias"]
            )
        top_indices = np.argsort(-np.rint(outputs[:, 0] * 1e6), kind="stable")[:10]
        expected += [
            (resume["candidate_id"], rank, *positions[i], outputs[i, 0])
            for rank, i in enumerate(top_indices, 1)
        ]
    assert_rows_equal(
        rows(
            discover_queries()["suggest_target_positions"](spark, data_dir).drop(
                "is_own_target"
            )
        ),
        expected,
    )


def test_live_crawl_persists_pages_and_reports_stop_reason_per_location(
    spark, tmp_path, caplog
):
    def fetch(location, page, _):
        if page == 1:
            return 200, '{"jobs": [{}, {}]}'
        return (429, "slow down") if location == "Busy" else (200, "{}")

    location_rows = [
        {"location_ord": 0, "location": "Busy"},
        {"location_ord": 1, "location": "Calm"},
    ]
    locations_df = table(spark, "search_locations", location_rows)
    with caplog.at_level(logging.INFO, "hireloom"):
        pages_df, requests_df = ingest.crawl_and_log_requests(
            make_live_source(fetch, 9, pause_seconds=0), locations_df, tmp_path
        )
    expected = [
        (9, 0, 1, "Busy", 200, "ok", 2, 2),
        (9, 0, 2, "Busy", 429, "http_error", 0, 2),
        (9, 1, 1, "Calm", 200, "ok", 2, 4),
        (9, 1, 2, "Calm", 200, "exhausted", 0, 4),
    ]
    assert_rows_equal(rows(requests_df), expected)
    assert "Busy stopped at page 2: http_error, HTTP status 429." in caplog.messages
    assert_rows_equal(
        rows(paging.crawl_coverage(pages_df, locations_df), "stop_reason"),
        [("http_error",), ("exhausted",)],
    )
