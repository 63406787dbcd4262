"""Tests for the transformer encoder, using a stub model that only performs a token embedding lookup."""

import numpy as np
import pytest

from hireloom.operators.candidates import embed_matching_texts
from hireloom.operators.encoders import TransformerEncoder
from hireloom.operators.matching import Matcher
from tests.support import assert_rows_equal, rows, table

tokenizers = pytest.importorskip("tokenizers")
pytest.importorskip("onnxruntime")

VOCABULARY = ["[PAD]", "[UNK]", "[CLS]", "[SEP]", "cook", "##s"]


def field(field_number, payload):
    """Encode a length-delimited Protocol Buffers field, with its length as a two-byte varint."""
    return (
        bytes([field_number << 3 | 2, len(payload) & 127 | 128, len(payload) >> 7])
        + payload
    )


def whole(field_number, value):
    return bytes([field_number << 3, value])


def make_lookup_model(embedding_matrix):
    """Build a serialized ONNX model with a single Gather node."""

    def encode_value_info(name, element_type):
        return field(1, name) + field(2, field(1, whole(1, element_type)))

    node = (
        field(1, b"matrix")
        + field(1, b"input_ids")
        + field(2, b"hidden")
        + field(4, b"Gather")
    )
    tensor_header = (
        b"".join(whole(1, size) for size in embedding_matrix.shape)
        + whole(2, 1)
        + field(8, b"matrix")
    )
    graph = (
        field(1, node)
        + field(2, b"lookup")
        + field(5, tensor_header + field(9, embedding_matrix.astype("<f4").tobytes()))
    )
    graph += (
        field(11, encode_value_info(b"input_ids", 7))
        + field(11, encode_value_info(b"attention_mask", 7))
        + field(12, encode_value_info(b"hidden", 1))
    )
    return whole(1, 8) + field(7, graph) + field(8, whole(2, 17))


@pytest.fixture(scope="module")
def encoder(spark, tmp_path_factory):
    model_dir = tmp_path_factory.mktemp("model")
    (model_dir / "lookup.onnx").write_bytes(
        make_lookup_model(np.eye(len(VOCABULARY)) * 128)
    )
    token_ids = {token: token_id for token_id, token in enumerate(VOCABULARY)}
    tokenizers.BertWordPieceTokenizer(token_ids).save(str(model_dir / "lookup.json"))
    return TransformerEncoder(
        spark, str(model_dir / "lookup.onnx"), str(model_dir / "lookup.json")
    )


def test_mean_pooling_includes_padding_and_blank_text_yields_zero_vector(
    spark, encoder
):
    texts = ["COOKS stew", "cook " * 500, " \n", None]
    postings_df = table(
        spark,
        "stored_postings",
        [{"id": n, "description": text} for n, text in enumerate(texts)],
    )
    resumes_df = table(
        spark, "resumes", [{"candidate_id": 9, "skills": ["Cook", "cook"]}]
    )
    assert_rows_equal(
        rows(embed_matching_texts(postings_df, resumes_df, encoder)),
        [
            (0, "description", [123, 1, 1, 1, 1, 1]),
            (1, "description", [0, 0, 1, 1, 126, 0]),
            (2, "description", [0] * 6),
            (3, "description", [0] * 6),
            (9, "career_objective", [0] * 6),
            (9, "responsibilities_1", [0] * 6),
            (9, "skills_text", [124, 0, 1, 1, 2, 0]),
        ],
    )


def test_embeddings_are_not_shuffled_and_skewed_text_spans_partitions(spark, encoder):
    input_df = spark.range(12_000).selectExpr(
        "id", "IF(id % 4 = 0, 'stew', 'cook') AS a", "repeat('cook ', id % 2) AS b"
    )
    embedded_df = encoder.embed(input_df, {"first": "a", "second": "b"})
    physical_plan = embedded_df._jdf.queryExecution().executedPlan().toString()
    after_encoding, _, before_encoding = physical_plan.partition("embed_transformer")
    assert "Exchange" not in after_encoding and "Exchange" in before_encoding
    assert embedded_df.columns == ["id", "a", "b", "first", "second"]
    stew = [125, 1, 1, 1, 0, 0]
    cook = [125, 0, 1, 1, 1, 0]
    blank = [0] * 6
    expected = [(stew, blank, 3000), (cook, blank, 3000), (cook, cook, 6000)]
    assert_rows_equal(rows(embedded_df.groupBy("first", "second").count()), expected)
    skewed_df = encoder.embed(
        input_df.filter("a = 'cook'").union(input_df.filter("a = 'cook'")),
        {"first": "a"},
    )
    assert len(set(rows(skewed_df.selectExpr("spark_partition_id()")))) > 1


def test_frequent_texts_are_separated_from_infrequent_texts(
    spark, encoder, either_route
):
    input_df = spark.range(400).selectExpr(
        "id < 200 AS common", "string(IF(id < 200, id % 10, id)) AS text"
    )
    assert (
        rows(encoder.embed(input_df, {"vector": "text"}), "common")
        == [(False,)] * 200 + [(True,)] * 200
    )


def test_matcher_supports_transformer_encoder(spark, encoder):
    postings_df = table(
        spark,
        "stored_postings",
        [{"id": 1, "description": "stew"}, {"id": 2, "description": "cooks"}],
    )
    resumes_df = table(
        spark, "resumes", [{"candidate_id": 9, "career_objective": "Cooks"}]
    )
    recommendations_df = Matcher(encoder, list_length=1).best_postings(
        resumes_df, postings_df.select("id", "description")
    )
    assert_rows_equal(rows(recommendations_df), [(9, 1, 2, 0.4)])
