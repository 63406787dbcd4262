"""Test that each pipeline stage filters the previous stage's output, using a synthetic corpus with injected defects."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import prose
from tests.support import assert_rows_equal, records, rows

BOILERPLATE_LINE = "Read our terms of use."
BENCHMARK_ITEM = prose(20, 999)
CLEAN_DOCS = {doc_id: prose(600 + doc_id, doc_id) for doc_id in range(30)}
LOW_QUALITY_DOCS = {100 + i: prose(80, i).upper().replace(" ", "!! ") for i in range(8)}
ONLY_NOTICE, COPY, NEAR_COPY, LEAK, NULL, EMPTY, LONG = range(200, 207)
DUPLICATE_DOCS = dict.fromkeys(range(300, 320), CLEAN_DOCS[8])
CONFLICTING_COLUMNS = dict.fromkeys(
    ("score", "dropped_lines", "component_id", "leak", "coded", "id"), "own"
)


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    texts = {
        **{
            doc_id: f"{text}\n{BOILERPLATE_LINE}" if doc_id % 2 else text
            for doc_id, text in CLEAN_DOCS.items()
        },
        **LOW_QUALITY_DOCS,
        **DUPLICATE_DOCS,
        ONLY_NOTICE: BOILERPLATE_LINE,
        COPY: CLEAN_DOCS[1],
        NEAR_COPY: CLEAN_DOCS[2] + " Also.",
        LEAK: f"{prose(300, 50)} {BENCHMARK_ITEM.replace(BENCHMARK_ITEM.split()[9], 'Other')}",
        NULL: None,
        EMPTY: "",
        LONG: prose(30_000, 51),
        None: prose(500, 52),
    }
    docs = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": None,
            "source": "a" if doc_id != 4 else None,
            "n_chars": len(text or ""),
        }
        for doc_id, text in [*texts.items(), (6, CLEAN_DOCS[6])]
    ]
    docs[0]["lang"] = "en"
    tables = {
        "documents": [doc | CONFLICTING_COLUMNS for doc in docs],
        "labels": [
            {"doc_id": doc_id, "quality": int(doc_id not in LOW_QUALITY_DOCS)}
            for doc_id in texts
        ],
        "benchmark": [{"item_id": 0, "text": BENCHMARK_ITEM}],
    }
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, table_rows in tables.items():
        pq.write_table(pa.Table.from_pylist(table_rows), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_each_stage_removes_only_expected_documents(
    spark, corpus, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "scratch_path", lambda *_: str(tmp_path))
    result_df = corpus_pipeline.run(spark, corpus)
    input_df = spark.read.parquet(f"{corpus}/documents.parquet")
    removed_ids_by_stage = [
        set(LOW_QUALITY_DOCS),
        {ONLY_NOTICE},
        {COPY, NEAR_COPY, EMPTY, *DUPLICATE_DOCS},
        {LEAK},
    ]
    for (stage_name, _), expected in zip(corpus_pipeline.STAGES, removed_ids_by_stage):
        output_df = spark.read.parquet(f"{tmp_path}/{stage_name}")
        assert output_df.schema == input_df.schema
        assert {
            doc_id
            for doc_id, in set(rows(input_df, "doc_id"))
            - set(rows(output_df, "doc_id"))
        } == expected, stage_name
        input_df = output_df
    final_docs = {doc["doc_id"]: doc for doc in records(input_df)}
    assert all(
        (final_docs[doc_id]["text"], final_docs[doc_id]["n_chars"]) == (text, len(text))
        for doc_id, text in CLEAN_DOCS.items()
    )
    assert all(
        CONFLICTING_COLUMNS.items() <= doc.items() for doc in final_docs.values()
    )
    assert_rows_equal(
        rows(result_df, "doc_id", result_df["n_tokens"] > 0),
        [(doc_id, doc_id != NULL) for doc_id in final_docs],
    )
