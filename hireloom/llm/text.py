"""Utilities for applying vectorized functions to text columns in size-bounded slices, and for word tokenization."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20


class TokenizedTexts(NamedTuple):
    """The flattened words of a batch of texts, with the word count of each text."""

    values: pa.StringArray
    counts: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def coded(self) -> tuple[np.ndarray, pa.StringArray]:
        """Dictionary-encode the words and return (indices, vocabulary)."""
        encoded = self.values.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary


def sanitize_text(text: Column | str) -> Column:
    """Make text safe for Arrow kernels by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def bounded_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive slices of whole texts, each no larger than ``target_bytes`` plus one text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    boundaries = np.flatnonzero(np.diff(end_offsets // target_bytes)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def map_texts(
    kernel: Callable[[pa.StringArray], pa.Array], text: Column | str, return_type: str
) -> Column:
    """Apply ``kernel`` to size-bounded slices of ``text`` in an Arrow UDF. No other column leaves the JVM."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in bounded_slices(texts):
                yield kernel(texts[batch_slice])

    return F.arrow_udf(apply_kernel, return_type)(sanitize_text(text))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def to_lists(values: pa.Array | np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Split ``values`` into lists with the lengths given by ``counts``."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def utf8_bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets of the texts in that buffer."""
    texts = texts.cast(pa.string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, texts.offset * 4)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.StringArray) -> TokenizedTexts:
    """Split each text into words on ASCII whitespace."""
    trimmed = pc.ascii_trim_whitespace(texts.cast(pa.string()))
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return TokenizedTexts(
        word_lists.flatten(),
        pc.list_value_length(word_lists).fill_null(0).to_numpy().astype(np.int64),
    )


def fold(
    texts: pa.StringArray, replacements: dict[str, str] | None = None
) -> pa.StringArray:
    """Normalize texts by lowercasing them and replacing non-alphanumeric characters with spaces.

    ``replacements`` maps ASCII characters to the ASCII character to substitute instead of a space.
    """
    translation_table = np.array(
        [code if code > 127 or chr(code).isalnum() else 32 for code in range(256)],
        np.uint8,
    )
    for char, replacement in (replacements or {}).items():
        translation_table[ord(char)] = ord(replacement)
    data, offsets = utf8_bytes(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " ")
    )
    return pa.StringArray.from_buffers(
        len(texts), pa.py_buffer(offsets), pa.py_buffer(translation_table.take(data))
    )
