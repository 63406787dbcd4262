"""Byte-pair encoding and decoding, with merges driven by a segment tree over adjacent pair ranks.

The vocabulary is a ``tokenizer.json`` that drops whitespace and uses an end-of-word suffix. Its own normalizer
and pre-tokenizer split text into pieces, so Unicode is classified exactly as it was in training. The words in each
slice of texts are deduplicated and encoded once, then array gathers map the token ids back to every occurrence.
"""

import json
import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hireloom.llm.merges import MergeTable
from hireloom.llm.text import (
    bounded_slices,
    counts_to_offsets,
    split_words,
    to_lists,
    sanitize_text,
)

MAX_VOCABULARY_BYTES = 64 << 20
_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_BYTES = 32 << 20
# Surrogate code points never occur in valid text, so they are safe placeholders for special tokens.
_SURROGATES = range(0xD800, 0xE000)


def _alphabet(token_to_id: dict[str, int], end_suffix: str) -> np.ndarray:
    """Build a lookup table from code point to token id, with one row for inside a piece and one for its end.

    Unknown code points map to -1. The last column covers all higher code points.
    """
    chars = {
        char
        for token in token_to_id
        if len(char := token.removesuffix(end_suffix)) == 1
    }
    table = np.full((2, ord(max(chars)) + 2), -1, np.int32)
    for char in chars:
        table[:, ord(char)] = token_to_id.get(char, -1), token_to_id.get(
            char + end_suffix, -1
        )
    return table


def _read_vocabulary(path: str) -> dict:
    """Validate a tokenizer file and load its lookup tables as plain values that any executor can unpickle."""
    if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large to broadcast.")
    raw_json = Path(path).read_text(encoding="utf-8")
    config = json.loads(raw_json)
    tokenizer = Tokenizer.from_str(raw_json)
    model = config["model"]
    added_tokens = config["added_tokens"]
    unsupported_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    if (
        model["type"] != "BPE"
        or not (
            model["end_of_word_suffix"]
            and config["normalizer"]
            and config["pre_tokenizer"]
        )
        or config["decoder"]
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip", "normalized")
        )
        or len(added_tokens) > len(_SURROGATES)
        or tokenizer.pre_tokenizer.pre_tokenize_str(" \t\n")
    ):
        raise ValueError(
            f"{path} is not a plain BPE vocabulary that drops white space and marks word ends."
        )
    token_to_id = model["vocab"]
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    id_to_token = {
        token_id: token for token, token_id in (token_to_id | special_tokens).items()
    }
    end_suffix = model["end_of_word_suffix"]
    placeholders = dict(zip(special_tokens, map(chr, _SURROGATES)))
    return {
        "alphabet": _alphabet(
            token_to_id
            | {
                placeholders[token] + end_suffix: special_tokens[token]
                for token in special_tokens
            },
            end_suffix,
        ),
        "rules": np.array(
            [
                (token_to_id[left], token_to_id[right], token_to_id[left + right])
                for left, right in merges
            ],
            int,
        ).reshape(-1, 3),
        "names": pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
            pa.string(),
        ),
        "stand_ins": placeholders,
        "normalizer": tokenizer.normalizer,
        "pre_tokenizer": tokenizer.pre_tokenizer,
    }


def _segment_sums(values: np.ndarray, segment_lengths: np.ndarray) -> np.ndarray:
    """Sum ``values`` over consecutive segments of the given lengths."""
    return np.diff(counts_to_offsets(values)[counts_to_offsets(segment_lengths)])


class _Encoder:
    """Encodes the texts of one task, using a bounded cache of token ids per word."""

    def __init__(self, vocabulary: dict):
        self._alphabet = vocabulary["alphabet"]
        self._stand_ins = vocabulary["stand_ins"]
        self._normalize = vocabulary["normalizer"].normalize_str
        self._cut = vocabulary["pre_tokenizer"].pre_tokenize_str
        longest_first = sorted(self._stand_ins, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._merges = MergeTable(vocabulary["rules"])
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        if (
            len(self._known) > _MAX_CACHED_WORDS
            or self._known_bytes > _MAX_CACHED_BYTES
        ):
            self._known, self._known_bytes = {}, 0
        words = split_words(texts)
        codes, dictionary = words.coded()
        distinct_words = dictionary.to_numpy(zero_copy_only=False)
        self._learn([word for word in distinct_words if word not in self._known])
        packed_ids = list(map(self._known.get, distinct_words))
        lengths = np.fromiter(map(len, packed_ids), np.int64, len(packed_ids)) // 4
        ids = (
            to_lists(np.frombuffer(b"".join(packed_ids), np.int32), lengths)
            .take(codes)
            .flatten()
        )
        return to_lists(ids, _segment_sums(lengths[codes], words.counts))

    def _pieces(self, word: str) -> list[str]:
        pieces = []
        for part in self._special.split(word):
            if part in self._stand_ins:
                pieces.append(self._stand_ins[part])
            else:
                pieces += [piece for piece, _ in self._cut(self._normalize(part))]
        return pieces

    def _learn(self, words: list[str]) -> None:
        pieces_by_word = list(map(self._pieces, words))
        pieces = list(chain.from_iterable(pieces_by_word))
        piece_lengths, piece_counts = (
            np.fromiter(map(len, seqs), np.int64, len(seqs))
            for seqs in (pieces, pieces_by_word)
        )
        code_points = np.frombuffer(
            "".join(pieces).encode("utf-32-le", "surrogatepass"), "<i4"
        )
        symbols = self._alphabet[0].take(code_points, mode="clip")
        piece_ends = np.cumsum(piece_lengths) - 1
        symbols[piece_ends] = self._alphabet[1].take(
            code_points[piece_ends], mode="clip"
        )
        piece_lengths = _segment_sums(symbols >= 0, piece_lengths)
        merged = self._merges.merge_pieces(symbols[symbols >= 0], piece_lengths)
        packed_ids = merged[merged >= 0].astype(np.int32).tobytes()
        byte_offsets = (
            4
            * counts_to_offsets(
                _segment_sums(merged >= 0, _segment_sums(piece_lengths, piece_counts))
            )
        ).tolist()
        self._known.update(
            zip(
                words,
                map(packed_ids.__getitem__, map(slice, byte_offsets, byte_offsets[1:])),
            )
        )
        self._known_bytes += len(packed_ids) + len(code_points)


def _decode_ids(ids: pa.ListArray, id_to_token: pa.StringArray) -> pa.StringArray:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    tokens = id_to_token.take(
        pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(id_to_token)))
    )
    counts = pc.list_value_length(ids).fill_null(0).to_numpy()
    if tokens.null_count:
        counts = _segment_sums(tokens.is_valid().to_numpy(zero_copy_only=False), counts)
    return pc.binary_join(to_lists(tokens.drop_null(), counts), " ")


class BytePairCodec:
    """Column functions that encode text to token ids and decode them, without a shuffle.

    Null or blank text encodes to no ids, and null or empty ids decode to ''. Special tokens in the text map to
    their own ids. Rows are processed independently, so duplicate rows and other columns do not affect the result.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str):
        self._vocabulary = spark.sparkContext.broadcast(
            _read_vocabulary(tokenizer_path)
        )

    def encode(self, text: Column | str) -> Column:
        """Encode the full text to token ids, without added special tokens, truncation or padding."""

        def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return self._encoded(batches)

        return F.arrow_udf(encode_texts, "array<int>")(sanitize_text(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode ids to space-separated tokens, keeping end-of-word suffixes. Null and unknown ids are skipped."""

        def decode_ids(batch: pa.Array) -> pa.Array:
            return _decode_ids(batch, self._vocabulary.value["names"])

        return F.arrow_udf(decode_ids, "string")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in one pass, returning a struct of the token ``ids`` and the ``decoded`` text."""

        def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in self._encoded(batches):
                decoded = _decode_ids(ids, self._vocabulary.value["names"])
                yield pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

        return F.arrow_udf(encode_and_decode, "ids array<int>, decoded string")(
            sanitize_text(text)
        )

    def _encoded(self, batches: Iterator[pa.Array]) -> Iterator[pa.ListArray]:
        encoder = _Encoder(self._vocabulary.value)
        return (
            encoder.encode(texts[chunk])
            for texts in batches
            for chunk in bounded_slices(texts)
        )
