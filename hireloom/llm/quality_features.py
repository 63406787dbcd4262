"""Language-agnostic text quality features that measure how closely a text resembles prose, each in [0, 1]."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hireloom.llm.text import counts_to_offsets, split_words, utf8_bytes

# Byte classes whose fractions are used as features. All non-ASCII bytes count as letters.
_BYTE_CLASSES = {
    "letters": bytes([*range(ord("a"), ord("z") + 1), *range(128, 256)]),
    "capitals": bytes(range(ord("A"), ord("Z") + 1)),
    "digits": b"0123456789",
    "line_breaks": b"\n",
    "stops": b".,;:",
    "exclamations": b"!?",
    "separators": b"|/\\\t",
    "brackets": b"<>[]{}",
    "symbols": b"#$%&*+=@^_`~",
}
_WORD_FEATURE_NAMES = (
    "shortness",
    "long_words",
    "words_without_letters",
    "shouted_words",
    "stuttered_words",
    "repeated_pairs",
    "repeated_phrases",
)
FEATURE_NAMES = (*_BYTE_CLASSES, *_WORD_FEATURE_NAMES)
_LONG_WORD_LENGTH = 25
_PHRASE_WORDS = 5
_NGRAM_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
# Smoothing terms added to each denominator to avoid extreme fractions for very short texts.
_SPARE_BYTES, _SPARE_WORDS = 12, 2


def _byte_class_fractions(texts: pa.StringArray) -> np.ndarray:
    data, offsets = utf8_bytes(texts)
    class_matrix = np.zeros((256, len(_BYTE_CLASSES)))
    for class_index, class_bytes in enumerate(_BYTE_CLASSES.values()):
        class_matrix[list(class_bytes), class_index] = 1
    counts = [
        np.bincount(data[start:stop], minlength=256) @ class_matrix
        for start, stop in pairwise(offsets)
    ]
    return np.reshape(counts, (len(texts), len(_BYTE_CLASSES))) / (
        np.diff(offsets)[:, None] + _SPARE_BYTES
    )


def _count_repeated_ngrams(
    word_ids: np.ndarray, offsets: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Count the word n-grams in each text that repeat an earlier n-gram in the same text."""
    ngram_hashes = word_ids.astype(np.uint64)
    for shift in range(1, ngram_size):
        ngram_hashes = ngram_hashes[:-1] * _NGRAM_HASH_BASE + word_ids[shift:].astype(
            np.uint64
        )
    sorted_per_text = (
        np.sort(ngram_hashes[start : max(start, stop - ngram_size + 1)])
        for start, stop in pairwise(offsets)
    )
    return np.array(
        [np.count_nonzero(hashes[1:] == hashes[:-1]) for hashes in sorted_per_text]
    )


def _word_feature_fractions(texts: pa.StringArray) -> np.ndarray:
    words = split_words(texts)
    (word_ids, vocab), text_indices, offsets = (
        words.coded(),
        words.owners(),
        counts_to_offsets(words.counts),
    )

    def count_matches(vocab_mask: pa.BooleanArray) -> np.ndarray:
        return np.bincount(
            text_indices[vocab_mask.to_numpy(zero_copy_only=False)[word_ids]],
            minlength=len(texts),
        )

    is_consecutive_repeat = (word_ids[1:] == word_ids[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    counts = (
        np.full(len(texts), _SPARE_WORDS),
        count_matches(pc.greater(pc.utf8_length(vocab), _LONG_WORD_LENGTH)),
        count_matches(pc.invert(pc.match_substring_regex(vocab, r"\pL"))),
        count_matches(
            pc.and_(pc.utf8_is_upper(vocab), pc.invert(pc.utf8_is_title(vocab)))
        ),
        np.bincount(text_indices[1:][is_consecutive_repeat], minlength=len(texts)),
        _count_repeated_ngrams(word_ids, offsets, 2),
        _count_repeated_ngrams(word_ids, offsets, _PHRASE_WORDS),
    )
    return np.column_stack(counts) / (words.counts[:, None] + _SPARE_WORDS)


def extract_text_features(texts: pa.StringArray) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in ``FEATURE_NAMES`` order.

    Fractions are square-root transformed because going from no noise to a little is more informative than any
    further increase.
    """
    return np.sqrt(
        np.hstack([_byte_class_fractions(texts), _word_feature_fractions(texts)])
    )
