"""Score documents with a GRU language model trained on the corpus itself."""

import math
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.llm import gru
from hireloom.llm.text import bounded_slices, sanitize_text
from hireloom.llm.vocabulary import ENCODED_SCHEMA, Vocabulary, build_vocabulary, encode
from hireloom.operators.joins import skew_aware_join
from hireloom.runtime import materialize

# Model size depends only on the number of hidden units, and is 37 MB at this limit.
MAX_UNITS = 384
_ROUND_GROWTH_FACTOR = 6
_MAX_REPLICAS = 4096
_MODELS_PER_MERGE = 16
# Large slices amortize the per-slice cost of indexing common tokens (encoding) and of stepping through the longest
# document (scoring).
_ENCODING_BYTES, _SCORING_BYTES = 4 << 20, 8 << 20
_MODEL_SCHEMA = "copy long, tokens long, model binary"


def _pack_model(state_dicts: tuple[gru.Weights, ...]) -> np.ndarray:
    return np.concatenate(
        [values.ravel() for state_dict in state_dicts for values in state_dict.values()]
    )


def _unpack_model(
    model: np.ndarray, shapes: dict[str, tuple]
) -> tuple[gru.Weights, gru.Weights]:
    """Return the weights and AdaGrad accumulators as views into the flat ``model`` vector."""
    offsets = np.cumsum([math.prod(shape) for shape in shapes.values()])
    return tuple(
        {
            name: values.reshape(shapes[name])
            for name, values in zip(shapes, np.split(half, offsets))
        }
        for half in np.split(model, 2)
    )


def _concat_symbols(documents: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(documents), np.int16)


def _average_models(models: pa.Table) -> pa.Table:
    """Average the models, weighting each by the number of tokens it was trained on."""
    models = models.sort_by("copy")
    token_counts = models["tokens"].to_numpy()
    weighted_models = zip(token_counts / token_counts.sum(), models["model"])
    mean = sum(
        weight * np.frombuffer(model.as_buffer(), np.float32)
        for weight, model in weighted_models
    ).astype(np.float32)
    group_id = models["copy"][0].as_py() // _MODELS_PER_MERGE
    return pa.table(
        {"copy": [group_id], "tokens": [token_counts.sum()], "model": [mean.tobytes()]}
    )


def _train_round(
    documents: DataFrame, num_shards: int, model: np.ndarray, shapes: dict[str, tuple]
) -> np.ndarray:
    """Train up to ``_MAX_REPLICAS`` replicas of ``model`` on the shards, then average them by tree aggregation."""
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    num_replicas = min(num_shards, _MAX_REPLICAS)

    def train_replica(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["shard"].to_pylist(), batch["symbols"].to_pylist())
        )
        replica = broadcast_model.value.copy()
        num_tokens = 0
        for shard, shard_rows in groupby(rows, itemgetter(0)):
            symbols = _concat_symbols(map(itemgetter(1), shard_rows))
            gru.train(*_unpack_model(replica, shapes), symbols)
            num_tokens += len(symbols)
        if num_tokens:
            yield pa.record_batch(
                {
                    "copy": [shard % num_replicas],
                    "tokens": [num_tokens],
                    "model": [replica.tobytes()],
                }
            )

    partitioned = documents.repartitionById(
        num_replicas, (F.col("shard") % num_replicas).cast("int")
    )
    models = partitioned.sortWithinPartitions("shard", "draw").mapInArrow(
        train_replica, _MODEL_SCHEMA
    )
    num_models = num_replicas
    while num_models > _MODELS_PER_MERGE:
        grouped = models.groupBy(
            F.floor(F.col("copy") / _MODELS_PER_MERGE).alias("merge")
        )
        models = grouped.applyInArrow(_average_models, _MODEL_SCHEMA)
        num_models = math.ceil(num_models / _MODELS_PER_MERGE)
    collected = models.toArrow()
    broadcast_model.destroy()
    return (
        np.frombuffer(_average_models(collected)["model"][0].as_py(), np.float32)
        if collected.num_rows
        else model
    )


def _train(
    encoded: DataFrame,
    vocabulary: Vocabulary,
    units: int,
    epochs: int,
    shard_tokens: int,
) -> gru.Weights:
    """Train for ``epochs`` epochs in rounds of shards, each round starting from the previous round's averaged model.

    Rounds start at one shard and grow, because model averaging only works well once replicas share learned features.
    The first round that uses all replicas takes every remaining shard, so an epoch has at most six rounds.
    """
    state_dicts = gru.init_weights(vocabulary.masses, units)
    model = _pack_model(state_dicts)
    shapes = {name: values.shape for name, values in state_dicts[0].items()}
    num_shards = math.ceil(vocabulary.tokens / shard_tokens)
    round_size = 1
    for epoch in range(epochs):
        hashed = encoded.select(
            "symbols", F.xxhash64(F.lit(epoch), "doc_id", "symbols").alias("draw")
        )
        first_shard = 0
        while first_shard < num_shards:
            sharded = hashed.withColumn(
                "shard", F.pmod("draw", F.lit(num_shards)) - first_shard
            )
            round_shards = (
                min(round_size, num_shards - first_shard)
                if round_size < _MAX_REPLICAS
                else num_shards - first_shard
            )
            model = _train_round(
                sharded.filter(F.col("shard").between(0, round_shards - 1)),
                round_shards,
                model,
                shapes,
            )
            first_shard = first_shard + round_shards
            round_size = round_size * _ROUND_GROWTH_FACTOR
    return _unpack_model(model, shapes)[0]


def _encoded(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    broadcast_vocab = texts.sparkSession.sparkContext.broadcast(
        (vocabulary.common, vocabulary.masses)
    )

    def encode_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (
                batch[chunk] for chunk in bounded_slices(batch["text"], _ENCODING_BYTES)
            ):
                encoded_rows = encode(rows["text"], *broadcast_vocab.value)
                yield encoded_rows.append_column(
                    "doc_id", rows["doc_id"]
                ).append_column("held_out", rows["held_out"])

    encoded = texts.mapInArrow(
        encode_texts, f"{ENCODED_SCHEMA}, doc_id long, held_out boolean"
    )
    return materialize(encoded.withColumn("row", F.monotonically_increasing_id()))


def _score_with_network(encoded: DataFrame, weights: gru.Weights) -> DataFrame:
    """Add the log10 probability of each document's symbols as ``network``, and drop ``symbols`` and ``rare``."""
    broadcast_weights = encoded.sparkSession.sparkContext.broadcast(weights)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (
                batch[chunk]
                for chunk in bounded_slices(batch["symbols"], _SCORING_BYTES)
            ):
                symbols = _concat_symbols(rows["symbols"].to_pylist())
                lengths = rows["n_tokens"].to_numpy()
                scores = gru.log_likelihoods(broadcast_weights.value, symbols, lengths)
                yield rows.drop_columns(["symbols"]).append_column(
                    "network", pa.array(scores / math.log(10))
                )

    return encoded.drop("rare").mapInArrow(
        score_batches, encoded.drop("rare", "symbols").schema.add("network", "double")
    )


def score_documents(
    docs: DataFrame,
    held_out: Column,
    units: int = 16,
    epochs: int = 1,
    shard_tokens: int = 1_000_000,
    common_tokens: int = 400_000,
) -> DataFrame:
    """Train on all documents that are not ``held_out``, then score every document.

    Text is split on ASCII whitespace, with A-Z lowercased and an end-of-document token appended. Returns one row
    (doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) per document. ``score`` is the model's
    log10 probability of the full text, and ``base_score`` is the same under an add-one smoothed unigram model.

    Each training task holds about ``shard_tokens`` tokens in memory at a time. Counts for the ``common_tokens`` most
    frequent words are broadcast and the rest are joined, so no counts are dropped.

    Null or blank text yields only the end token, and a null ``held_out`` is treated as false. Duplicate rows are each
    used for training and scored, and other columns are ignored. With no training data, the untrained model is used.
    """
    if not 1 <= units <= MAX_UNITS:
        raise ValueError(
            f"units must be between 1 and {MAX_UNITS}, so that the model can be broadcast."
        )
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        sanitize_text("text").alias("text"),
    )
    vocabulary = build_vocabulary(texts.filter(~F.col("held_out")), common_tokens)
    encoded = _encoded(texts, vocabulary)
    weights = _train(
        encoded.filter(~F.col("held_out")), vocabulary, units, epochs, shard_tokens
    )
    rare_token_stats = (
        skew_aware_join(
            encoded.select("row", F.explode("rare").alias("token")),
            vocabulary.rare,
            ["token"],
        )
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("count") + 1)).alias("rare_log_counts"),
        )
    )
    log_counts = F.col("log_counts") + F.coalesce("rare_log_counts", F.lit(0.0))
    log_total = math.log10(vocabulary.tokens + vocabulary.distinct + 1)
    return (
        _score_with_network(encoded, weights)
        .join(rare_token_stats, "row", "left")
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
            F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
            (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
            (F.col("network") + log_counts - F.col("log_masses")).alias("score"),
        )
    )
