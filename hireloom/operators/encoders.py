"""Text encoders. Every job that compares texts accepts an encoder, so the model can be swapped."""

import os
from collections.abc import Callable, Iterator, Mapping
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.functions.arrays import to_vectors
from hireloom.functions.text import tokens
from hireloom.operators.joins import get_unique_column_name
from hireloom.operators.lookup import VectorLookup
from hireloom.runtime import broadcast_if_small, materialize_with_count
from hireloom.schemas import VECTOR

# The sequence length the models expect; shorter texts are padded to it.
MAX_SEQUENCE_LENGTH = 128

_TEXTS_PER_TASK = 5000
# If every text in a partition repeats this often, there are few enough embeddings for Parquet dictionary encoding.
_COMMON_TEXT_THRESHOLD = 16
_TOKEN_TRANSLATION_TABLE = bytes(
    ord(chr(code).lower()) if code < 128 and chr(code).isalnum() else ord(" ")
    for code in range(256)
)


class TextEncoder(Protocol):
    """Interface for adding text embedding columns to a DataFrame."""

    def embed(self, df: DataFrame, text_cols: Mapping[str, Column | str]) -> DataFrame:
        """Add an ``array<float>`` column per key of ``text_cols``. Null or blank text yields a zero vector."""


def _split_tokens(texts: pa.Array) -> pa.ListArray:
    """Tokenize a batch like ``functions.text.tokens``, operating directly on its byte buffer."""
    _, offsets, data = texts.buffers()
    translated = pa.py_buffer(data.to_pybytes().translate(_TOKEN_TRANSLATION_TABLE))
    cleaned = pa.Array.from_buffers(
        texts.type, len(texts), [None, offsets, translated], offset=texts.offset
    )
    return pc.ascii_split_whitespace(pc.ascii_trim_whitespace(cleaned))


class TokenMeanEncoder:
    """Encoder that mean-pools vectors from a (``token``, ``vector``) lookup table over ``max_length`` positions.

    Out-of-vocabulary tokens and padding count as zero vectors.
    """

    def __init__(self, token_vectors: DataFrame, max_length: int = MAX_SEQUENCE_LENGTH):
        vocabulary_df = token_vectors.filter("token != ''").selectExpr(
            "token AS name", "vector"
        )
        self._lookup = VectorLookup(vocabulary_df)
        self._places = max_length

    def embed(self, df: DataFrame, text_cols: Mapping[str, Column | str]) -> DataFrame:
        """Add an embedding column per key of ``text_cols``. No shuffle is needed if the vocabulary is broadcast."""
        max_length = self._places
        sum_vectors = self._lookup.in_tasks()
        if sum_vectors is None:
            for name, text in text_cols.items():
                df = self._lookup.joined(df, F.slice(tokens(text), 1, max_length), name)
            return df.withColumns(
                {
                    name: F.transform(name, lambda x: (x / max_length).cast("float"))
                    for name in text_cols
                }
            )

        @F.arrow_udf(VECTOR)
        def embed_tokens(batch: pa.Array) -> pa.Array:
            dict_encoded = batch.fill_null("").dictionary_encode()
            means = (
                sum_vectors(
                    pc.list_slice(_split_tokens(dict_encoded.dictionary), 0, max_length)
                )
                / max_length
            )
            return to_vectors(means.astype(np.float32)[dict_encoded.indices.to_numpy()])

        return df.withColumns(
            {name: embed_tokens(text) for name, text in text_cols.items()}
        )


class TransformerEncoder:
    """Encoder that mean-pools a pretrained transformer's last hidden state over all positions, including padding.

    ``model`` is the path to an ONNX export whose first output is the last hidden state, and ``tokenizer_path``
    is the path to its ``tokenizer.json``. Spark distributes both files to the executors.
    """

    def __init__(
        self,
        spark: SparkSession,
        model: str,
        tokenizer_path: str,
        max_length: int = MAX_SEQUENCE_LENGTH,
        batch_size: int = 8,
    ):
        for path in (model, tokenizer_path):
            spark.sparkContext.addFile(path)
        self._settings = (
            os.path.basename(model),
            os.path.basename(tokenizer_path),
            max_length,
            batch_size,
        )

    def embed(self, df: DataFrame, text_cols: Mapping[str, Column | str]) -> DataFrame:
        """Add an embedding column per key of ``text_cols``.

        Embeddings are far larger than their texts, so only texts are shuffled and embeddings are computed lazily
        afterwards. Rows are sorted by text into balanced partitions, and each distinct text in a batch is
        encoded once. Materialize the result if it is read more than once.
        """
        settings = self._settings
        col_names = list(text_cols)

        def embed_transformer(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            encode = _load_transformer(*settings)
            return (_embedded(batch, col_names, encode) for batch in batches)

        filled_df = df.withColumns(
            {name: F.coalesce(text, F.lit("")) for name, text in text_cols.items()}
        )
        schema = filled_df.withColumns(
            {name: F.lit(None).cast(VECTOR) for name in col_names}
        ).schema
        return _repartition_by_text(filled_df, col_names).mapInArrow(
            embed_transformer, schema
        )


def _repartition_by_text(df: DataFrame, col_names: list[str]) -> DataFrame:
    """Repartition rows evenly, co-locating identical texts and separating frequent texts from the rest."""
    row_id_col, key_col, count_col = (
        get_unique_column_name(df, name) for name in ("_row", "_text_key", "_copies")
    )
    keyed_df = df.withColumns(
        {row_id_col: F.monotonically_increasing_id(), key_col: F.xxhash64(col_names[0])}
    )
    materialized_df, row_count = materialize_with_count(keyed_df)
    frequent_keys_df = (
        materialized_df.groupBy(key_col)
        .count()
        .toDF(key_col, count_col)
        .filter(F.col(count_col) >= _COMMON_TEXT_THRESHOLD)
    )
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, row_count // _TEXTS_PER_TASK
    )
    sort_keys = [count_col, key_col, *map(F.xxhash64, col_names[1:])]
    # Including the row id lets a very frequent text span several partitions, which avoids skew.
    partitioned_df = materialized_df.join(
        broadcast_if_small(frequent_keys_df), key_col, "left"
    ).repartitionByRange(num_partitions, *sort_keys, row_id_col)
    return partitioned_df.sortWithinPartitions(*sort_keys).drop(
        row_id_col, key_col, count_col
    )


def _embedded(
    batch: pa.RecordBatch,
    col_names: list[str],
    encode: Callable[[pa.Array], np.ndarray],
) -> pa.RecordBatch:
    """Replace the batch's named text columns with their embeddings."""
    dict_encoded = pa.concat_arrays(
        [batch[name] for name in col_names]
    ).dictionary_encode()
    vectors = encode(dict_encoded.dictionary)
    indices_by_col = dict_encoded.indices.to_numpy().reshape(len(col_names), -1)
    columns = dict(zip(batch.column_names, batch.columns))
    return pa.record_batch(
        columns
        | {
            name: to_vectors(vectors[indices])
            for name, indices in zip(col_names, indices_by_col)
        }
    )


def _load_transformer(
    model: str, tokenizer_file: str, max_length: int, batch_size: int
) -> Callable[[pa.Array], np.ndarray]:
    import onnxruntime
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(SparkFiles.get(tokenizer_file))
    tokenizer.enable_truncation(max_length)
    tokenizer.enable_padding(
        length=max_length, pad_id=(tokenizer.padding or {}).get("pad_id", 0)
    )
    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    session = onnxruntime.InferenceSession(SparkFiles.get(model), options)
    encoding_attrs = {
        "input_ids": "ids",
        "attention_mask": "attention_mask",
        "token_type_ids": "type_ids",
    }

    def infer(texts: list[str]) -> np.ndarray:
        encodings = [tokenizer.encode(text) for text in texts]
        input_feed = {
            model_input.name: np.array(
                [
                    getattr(encoding, encoding_attrs[model_input.name])
                    for encoding in encodings
                ],
                np.int64,
            )
            for model_input in session.get_inputs()
        }
        return session.run([session.get_outputs()[0].name], input_feed)[0].mean(axis=1)

    embedding_dim = infer([""]).shape[1]

    def encode(batch: pa.Array) -> np.ndarray:
        texts = batch.to_pylist()
        non_blank_indices = [i for i, text in enumerate(texts) if text.strip()]
        vectors = np.zeros((len(texts), embedding_dim), np.float32)
        for start in range(0, len(non_blank_indices), batch_size):
            batch_indices = non_blank_indices[start : start + batch_size]
            vectors[batch_indices] = infer([texts[i] for i in batch_indices])
        return vectors

    return encode
