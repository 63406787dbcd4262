"""Learn an insult lexicon for any language from texts labelled toxic or clean."""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.llm.examples import sample_labelled_examples
from hireloom.llm.text import (
    bounded_slices,
    fold,
    map_texts,
    counts_to_offsets,
    split_words,
    sanitize_text,
)
from hireloom.llm.toxicity import (
    STEM_LENGTHS,
    detect_abusive_clauses,
    find_first_matching_term,
)
from hireloom.runtime import materialize

_MAX_WORD_LENGTH = 40
_MIN_CONFIDENCE = 0.5
_VOTES_PER_TEXT = 3
# Calibration divides confidences by _CAUTION_STEP ** k, for some k from 0 to _CAUTION_LEVELS.
_CAUTION_STEP, _CAUTION_LEVELS = 1.05, 30


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the toxic and clean texts that contain each word, per batch."""

    def count_doc_frequencies(batch: pa.RecordBatch) -> pa.Table:
        words = split_words(fold(batch["text"]))
        codes, distinct_words = words.coded()
        counts = np.zeros((2, len(distinct_words)), np.int64)
        for positive, (start, stop) in zip(
            batch["positive"].to_pylist(), pairwise(counts_to_offsets(words.counts))
        ):
            counts[int(positive), codes[start:stop]] += 1
        return pa.table(
            {"word": distinct_words, "toxic": counts[1], "clean": counts[0]}
        )

    for batch in batches:
        partial_counts = pa.concat_tables(
            count_doc_frequencies(batch[chunk])
            for chunk in bounded_slices(batch["text"])
        )
        totals = partial_counts.group_by("word", use_threads=False).aggregate(
            [("toxic", "sum"), ("clean", "sum")]
        )
        yield from totals.rename_columns(partial_counts.column_names).to_batches()


def _explode_terms(word_counts: DataFrame) -> DataFrame:
    """Explode each word into one row per matching ``term``: the word itself and each of its stems."""
    stems = (
        f"IF(length(word) >= {size}, concat(left(word, {size}), '*'), NULL)"
        for size in STEM_LENGTHS
    )
    return word_counts.withColumn(
        "term", F.expr(f"explode(array(word, {', '.join(stems)}))")
    ).dropna()


def _select_candidate_terms(
    word_counts: DataFrame, num_texts: int, num_toxic: int, max_terms: int
) -> pa.Table:
    """Return the terms significantly associated with toxic texts, by descending log-likelihood ratio.

    A term's ``prior`` is the probability that an unseen word matching it is toxic, estimated from words seen once.
    """
    base_rate = (num_toxic + 1) / (num_texts + 2)
    toxic, clean = F.col("toxic"), F.col("clean")
    toxic_rate = toxic / (toxic + clean)
    is_singleton = toxic + clean == 1
    log_likelihood_ratio = toxic * F.log(toxic_rate / base_rate) + F.coalesce(
        clean * F.log((1 - toxic_rate) / (1 - base_rate)), F.lit(0)
    )
    return (
        _explode_terms(word_counts)
        .groupBy("term")
        .agg(
            F.sum(toxic).alias("toxic"),
            F.sum(clean).alias("clean"),
            F.count_if(is_singleton).alias("once"),
            F.count_if(is_singleton & (toxic == 1)).alias("toxic_once"),
        )
        .withColumn("evidence", log_likelihood_ratio)
        # Correct for multiple comparisons: each text adds about 100 terms that could look toxic by chance.
        .filter(
            (toxic_rate > max(base_rate, _MIN_CONFIDENCE))
            & (F.col("evidence") >= math.log(100 * (num_texts + 1)))
        )
        .orderBy(
            F.desc("evidence"),
            F.col("term").endswith("*"),
            F.desc(F.length("term")),
            "term",
        )
        .limit(max_terms)
        .select(
            "term",
            ((F.col("toxic_once") + base_rate) / (F.col("once") + 1)).alias("prior"),
        )
        .toArrow()
    )


def _filter_top_voted_terms(toxic_texts: DataFrame, candidates: pa.Table) -> pa.Table:
    """Keep the candidates that rank in the top ``_VOTES_PER_TEXT`` matches of at least one toxic text."""
    terms = candidates["term"].combine_chunks()

    def get_top_ranks(texts: pa.StringArray) -> pa.ListArray:
        words = split_words(fold(texts))
        codes, distinct_words = words.coded()
        ranks_per_text = np.split(
            find_first_matching_term(distinct_words, terms)[codes],
            counts_to_offsets(words.counts)[1:],
        )[:-1]
        return pa.array(
            [
                np.unique(ranks[ranks < len(terms)])[:_VOTES_PER_TEXT]
                for ranks in ranks_per_text
            ],
            pa.list_(pa.int32()),
        )

    votes = toxic_texts.select(
        map_texts(get_top_ranks, "text", "array<int>").alias("ranks")
    )
    return candidates.take(
        votes.select(F.explode("ranks").alias("rank"))
        .distinct()
        .toArrow()
        .sort_by("rank")["rank"]
    )


def _estimate_confidences(
    word_counts: DataFrame, terms: pa.Table, max_terms: int
) -> dict[str, float]:
    """Estimate the insult probability of the observed words matching ``terms``, followed by the stems.

    Probabilities at or below ``_MIN_CONFIDENCE`` are set to 0.
    """
    # Weight clean occurrences more than toxic ones, because harmless words also appear in toxic texts.
    matched_words = (
        _explode_terms(word_counts)
        .join(F.broadcast(word_counts.sparkSession.createDataFrame(terms)), "term")
        .groupBy("word")
        .agg(
            F.expr("max((toxic + 2 * prior) / (toxic + 2 * clean + 2))"),
            F.expr("max(toxic + clean) AS uses"),
        )
        .orderBy(F.desc("uses"), "word")
        .limit(max_terms)
    )
    confidences = {word: confidence for word, confidence, _ in matched_words.collect()}
    confidences |= {
        row["term"]: row["prior"]
        for row in terms.to_pylist()
        if row["term"].endswith("*")
    }
    return {
        term: confidence if confidence > _MIN_CONFIDENCE else 0.0
        for term, confidence in confidences.items()
    }


def _calibrate_confidences(
    examples: DataFrame, insults: dict[str, float], threshold: float
) -> dict[str, float]:
    """Scale confidences down to minimize misclassified examples, so that an ambiguous word alone is not flagged."""
    severity_ratio = detect_abusive_clauses("text", insults)["severity"] / -math.log1p(
        -threshold
    )
    levels = examples.select(
        "positive", F.floor(F.log(_CAUTION_STEP, severity_ratio)).alias("level")
    )
    net_positives = dict(
        levels.groupBy("level").agg(F.expr("sum(IF(positive, 1, -1))")).collect()
    )
    added_errors = np.cumsum(
        [0, *(net_positives.get(level, 0) for level in range(_CAUTION_LEVELS))]
    )
    return {
        term: confidence / _CAUTION_STEP ** int(added_errors.argmin())
        for term, confidence in insults.items()
    }


def learn_insults(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    threshold: float = 0.3,
    max_examples: int = 50_000,
    max_terms: int = 20_000,
) -> dict[str, float]:
    """Learn words and stems that predict label 1, with confidences calibrated for flagging at ``threshold``.

    Up to ``max_terms`` words and ``max_terms`` stems are learned from at most ``max_examples`` labelled documents.
    Each toxic example votes only for its top few terms, so harmless words in a heavily duplicated toxic text are not
    learned as insults. Observed words matching a stem are listed first with their own confidence, so harmless ones
    override the stem. Null labels are ignored, and the result is empty if there are no toxic examples.
    """
    examples = sample_labelled_examples(docs, labels, label, max_examples).select(
        "positive", sanitize_text("text").alias("text")
    )
    word_counts = materialize(
        examples.mapInArrow(_count_words, "word string, toxic long, clean long")
        .filter(F.length("word") <= _MAX_WORD_LENGTH)
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    num_texts, num_toxic = examples.agg(F.count("*"), F.count_if("positive")).first()
    terms = _filter_top_voted_terms(
        examples.filter("positive"),
        _select_candidate_terms(word_counts, num_texts, num_toxic, max_terms),
    )
    return _calibrate_confidences(
        examples, _estimate_confidences(word_counts, terms, max_terms), threshold
    )
