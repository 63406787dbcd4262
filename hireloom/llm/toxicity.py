"""Toxicity scoring with a weighted finite-state grammar applied to each clause."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.llm.abuse_grammar import WORD_CLASSES, Tag, build_abuse_grammar
from hireloom.llm.text import (
    TokenizedTexts,
    fold,
    map_texts,
    counts_to_offsets,
    split_words,
)
from hireloom.llm.transducers import Transducer

# A term is a whole word, or a stem of one of these lengths followed by '*'.
STEM_LENGTHS = range(3, 9)
# Punctuation kept as grammar tokens: clause terminators, line breaks, commas and quotation marks.
_PUNCTUATION_TOKENS = {**dict.fromkeys(".!?;", "."), "\n": "/", ",": ",", '"': '"'}
_FINDINGS_SCHEMA = "severity double, matched_clauses int, worst_clause string"


def _tokenize(texts: pa.StringArray) -> TokenizedTexts:
    normalized = fold(
        pc.replace_substring_regex(texts, "[“”„«»]", '"'), _PUNCTUATION_TOKENS
    )
    for mark in set(_PUNCTUATION_TOKENS.values()):
        normalized = pc.replace_substring(normalized, mark, f" {mark} ")
    return split_words(normalized)


def _expand_terms(words: pa.StringArray) -> list[pa.StringArray]:
    """Return the terms that match each word: the word itself and its stems (null where the word is too short)."""
    lengths = pc.utf8_length(words)
    stems = (
        pc.if_else(
            pc.less(lengths, stem_length),
            None,
            pc.utf8_replace_slice(words, stem_length, 2**31 - 1, "*"),
        )
        for stem_length in STEM_LENGTHS
    )
    return [words, *stems]


def find_first_matching_term(
    words: pa.StringArray, terms: pa.StringArray
) -> np.ndarray:
    """Return the index of the first matching term for each word, or ``len(terms)`` if none matches."""
    return np.min(
        [
            pc.index_in(variants, terms).fill_null(len(terms)).to_numpy()
            for variants in _expand_terms(words)
        ],
        axis=0,
    )


def _build_lexicon(insults: dict[str, float]) -> pa.RecordBatch:
    """Build the (term, tag, confidence) lexicon. If several terms match a word, the first takes precedence."""
    entries = {
        word: (tag, float(tag in (Tag.INSULT, Tag.HARM)))
        for tag, words in WORD_CLASSES.items()
        for word in words.split()
    }
    for term, confidence in insults.items():
        entries.setdefault(term, (Tag.INSULT if confidence else Tag.WORD, confidence))
    tags, confidences = zip(*entries.values())
    return pa.record_batch(
        {"term": list(entries), "tag": list(map(int, tags)), "confidence": confidences}
    )


def _find_unmatched_quotes(tags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the positions of quotation marks that are unpaired within their line."""
    quote_positions = np.flatnonzero(tags == Tag.QUOTE)
    line_ids = np.searchsorted(
        np.union1d(offsets, np.flatnonzero(tags == Tag.BREAK)), quote_positions, "right"
    )
    quotes_per_line = np.unique(line_ids, return_counts=True)[1]
    return quote_positions[np.cumsum(quotes_per_line)[quotes_per_line % 2 == 1] - 1]


def _score_texts(
    texts: pa.StringArray, lexicon: pa.RecordBatch, grammar: Transducer
) -> pa.StructArray:
    words = _tokenize(texts)
    (codes, unique_words), offsets = words.coded(), counts_to_offsets(words.counts)
    term_indices = find_first_matching_term(unique_words, lexicon["term"])[codes]
    tags = np.append(lexicon["tag"], Tag.WORD).astype(np.int8)[term_indices]
    confidences = np.append(lexicon["confidence"], 0.0)
    tags[_find_unmatched_quotes(tags, offsets)] = Tag.WORD
    # Only clauses containing an INSULT or HARM token can have a non-zero weight.
    bounds = np.union1d(
        offsets, np.flatnonzero((tags == Tag.END) | (tags == Tag.BREAK)) + 1
    )
    flagged_clauses = np.unique(
        np.searchsorted(
            bounds, np.flatnonzero((tags == Tag.INSULT) | (tags == Tag.HARM)), "right"
        )
    )
    starts = bounds[flagged_clauses - 1]
    stops = bounds[flagged_clauses]
    # Prepend an opening quote to any clause that starts inside a quotation.
    open_quotes = (
        np.searchsorted(np.flatnonzero(tags == Tag.QUOTE), starts) % 2
    ).tolist()
    matches_by_text = [[] for _ in range(len(texts))]
    for text_index, start, stop, is_quoted in zip(
        np.searchsorted(offsets, starts, "right") - 1, starts, stops, open_quotes
    ):
        if weight := grammar.weigh([Tag.QUOTE] * is_quoted + tags[start:stop].tolist()):
            matches_by_text[text_index].append(
                (
                    weight * confidences[term_indices[start:stop]].max(),
                    slice(start, stop),
                )
            )

    def get_worst_clause(matches: list[tuple[float, slice]]) -> str | None:
        return (
            " ".join(
                words.values[max(matches, key=lambda clause: clause[0])[1]].to_pylist()
            )
            if matches
            else None
        )

    columns = {
        "severity": pa.array(
            [sum(weight for weight, _ in matches) for matches in matches_by_text],
            pa.float64(),
        ),
        "matched_clauses": pa.array(map(len, matches_by_text), pa.int32()),
        "worst_clause": pa.array(map(get_worst_clause, matches_by_text), pa.string()),
    }
    return pa.record_batch(columns).to_struct_array()


def detect_abusive_clauses(text: Column | str, insults: dict[str, float]) -> Column:
    """Return a struct column with a text's ``severity``, number of ``matched_clauses`` and ``worst_clause``.

    A clause's weight is its grammar weight times the highest confidence among its abusive words, and severity is
    the sum over all clauses. A quotation may span clauses within a line; unmatched quotation marks quote nothing.
    """
    lexicon = _build_lexicon(insults)
    grammar = build_abuse_grammar()
    return map_texts(
        lambda texts: _score_texts(texts, lexicon, grammar), text, _FINDINGS_SCHEMA
    )


def score_toxicity(
    docs_df: DataFrame, insults: dict[str, float] | None = None, threshold: float = 0.3
) -> DataFrame:
    """Return (doc_id, score, predicted, matched_clauses, worst_clause) for each document, without a shuffle.

    ``score`` is the probability that at least one clause is toxic; ``predicted`` is 1 if ``score >= threshold``.
    ``insults`` extends the built-in English word classes, in the format returned by ``insults.learn_insults``.

    Null or empty text scores 0 and has a null ``worst_clause``. The worst clause is lowercased, and ties go to the
    first clause. Duplicate rows are preserved, and other columns are ignored.
    """
    score = 1 - F.exp(-F.col("found.severity"))
    return docs_df.select(
        "doc_id", detect_abusive_clauses("text", insults or {}).alias("found")
    ).select(
        "doc_id",
        score.alias("score"),
        (score >= threshold).cast("int").alias("predicted"),
        "found.matched_clauses",
        "found.worst_clause",
    )
