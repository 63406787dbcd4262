"""Match posting titles to candidates' target positions by word overlap.

Matching is exact and case-sensitive, and the empty token between two consecutive spaces counts as a word.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.functions.text import to_sql_literals, words
from hireloom.operators.joins import skew_aware_join
from hireloom.operators.tiles import JOIN_TILE_LIMITS, materialize_salted, tile_by_cell
from hireloom.runtime import (
    LITERAL_SHARE,
    collect_if_small,
    run_concurrently,
    materialize_with_metrics,
)
from hireloom.schemas import POSTING_FIELDS

# Word sets up to this size are counted by enumerating their non-empty subsets (at most 63).
_MAX_LITERAL_WORDS = 6


class PositionWords:
    """Vocabulary of the candidates' target positions, inlined as SQL literals if small and joined as a table otherwise."""

    def __init__(self, candidates: DataFrame):
        self._table = candidates.select(
            F.explode(words("job_position_name")).alias("word")
        ).distinct()
        self._listed = collect_if_small(self._table, LITERAL_SHARE)

    def shared_with(self, postings: DataFrame) -> DataFrame:
        """Return the postings whose title contains a vocabulary word, with the matches as a sorted ``words`` array."""
        if self._listed is not None:
            vocabulary_sql = to_sql_literals(self._listed["word"].to_pylist()) or "NULL"
            matched_words_sql = (
                f"filter(split(title, ' '), word -> word IN ({vocabulary_sql}))"
            )
            return postings.filter(f"array_size({matched_words_sql}) > 0").selectExpr(
                "*", f"sort_array(array_distinct({matched_words_sql})) AS words"
            )
        titles = (
            postings.select("title")
            .distinct()
            .select("title", F.explode(F.array_distinct(words("title"))).alias("word"))
            .join(self._table, "word", "left_semi")
            .groupBy("title")
            .agg(F.expr("sort_array(collect_list(word)) AS words"))
        )
        return skew_aware_join(postings, titles, ["title"]).select(
            *postings.columns, "words"
        )


def filter_relevant_postings(postings: DataFrame, candidates: DataFrame) -> DataFrame:
    """Keep postings whose title shares a word with any candidate's position, without generating pairs."""
    return PositionWords(candidates).shared_with(postings).drop("words")


def get_relevant_versions(hits: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the relevant hits deduplicated on all ten posting fields, so an id may have several versions."""
    return filter_relevant_postings(hits.select(*POSTING_FIELDS).distinct(), candidates)


def _aggregate_titles(hits: DataFrame, position_words: PositionWords) -> DataFrame:
    return position_words.shared_with(
        hits.groupBy("title").agg(F.expr("count(1) AS hits"))
    )


def _aggregate_positions(candidates: DataFrame) -> DataFrame:
    return (
        candidates.filter("job_position_name IS NOT NULL")
        .groupBy("job_position_name")
        .agg(F.expr("count(1) AS candidates"))
        .withColumn("words", F.sort_array(F.array_distinct(words("job_position_name"))))
    )


def _join_on_shared_words(titles: DataFrame, positions: DataFrame) -> DataFrame:
    """Join titles to positions on word overlap and add ``shared_words``.

    To avoid duplicates, each pair is kept only for its first shared word.
    """
    left, right = run_concurrently(
        titles.sparkSession,
        lambda: materialize_salted(titles).frame,
        lambda: materialize_salted(positions).frame,
    )
    left = left.selectExpr("*", "explode(words) AS cell").withColumnRenamed(
        "words", "title_words"
    )
    right = right.selectExpr("*", "explode(words) AS cell").withColumnRenamed(
        "words", "position_words"
    )
    return (
        tile_by_cell(left, right, JOIN_TILE_LIMITS)
        .join()
        .withColumn("shared_words", F.array_intersect("title_words", "position_words"))
        .filter("cell = get(shared_words, 0)")
    )


def find_overlap_pairs(hits: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return distinct (title, position) pairs that share a word, with their hit, candidate and pair counts."""
    return _join_on_shared_words(
        _aggregate_titles(hits, PositionWords(candidates)),
        _aggregate_positions(candidates),
    ).selectExpr(
        "title",
        "job_position_name",
        "shared_words",
        "hits",
        "candidates",
        "hits * candidates AS pairs",
    )


def _count_word_subsets(word_sets: DataFrame, weight_col: str) -> DataFrame:
    """For each non-empty subset of words, sum ``weight_col`` over the word sets that contain it."""
    return (
        word_sets.selectExpr(
            "*", "explode(sequence(1, shiftleft(1, array_size(words)) - 1)) AS chosen"
        )
        .groupBy(
            F.expr(
                "filter(words, (word, place) -> getbit(chosen, place) = 1) AS subset"
            )
        )
        .agg(F.sum(weight_col).alias(weight_col))
    )


def _count_overlapping_pairs(titles: DataFrame, positions: DataFrame) -> DataFrame:
    """Return a single row with the number of (hit, candidate) ``pairs`` that share a word.

    Inclusion-exclusion over shared subsets keeps the cost linear regardless of word frequency. Only the
    rare texts with too many words to enumerate subsets fall back to a join.
    """

    def aggregate_word_sets(df: DataFrame, weight_col: str) -> tuple[DataFrame, dict]:
        aggregated = df.groupBy("words").agg(F.sum(weight_col).alias(weight_col))
        return materialize_with_metrics(
            aggregated, wordy=F.expr(f"count_if(NOT {is_short_sql})")
        )

    is_short_sql = f"array_size(words) <= {_MAX_LITERAL_WORDS}"
    (titles, title_metrics), (positions, position_metrics) = run_concurrently(
        titles.sparkSession,
        lambda: aggregate_word_sets(titles, "hits"),
        lambda: aggregate_word_sets(positions, "candidates"),
    )
    pair_count_sql = "CAST(hits AS decimal(19)) * candidates"
    terms = (
        _count_word_subsets(titles.filter(is_short_sql), "hits")
        .join(
            _count_word_subsets(positions.filter(is_short_sql), "candidates"), "subset"
        )
        .selectExpr(
            f"IF(array_size(subset) % 2 = 1, {pair_count_sql}, -{pair_count_sql}) AS pairs"
        )
    )
    if title_metrics["wordy"]:
        terms = terms.union(
            _join_on_shared_words(
                titles.filter(f"NOT {is_short_sql}"), positions
            ).selectExpr(pair_count_sql)
        )
    if position_metrics["wordy"]:
        terms = terms.union(
            _join_on_shared_words(
                titles.filter(is_short_sql), positions.filter(f"NOT {is_short_sql}")
            ).selectExpr(pair_count_sql)
        )
    return terms.selectExpr("bigint(coalesce(sum(pairs), 0)) AS pairs")


def compute_funnel_counts(hits: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the count at each filter stage of a recommendation run, as rows of ``stage`` and ``n``."""
    position_words = PositionWords(candidates)
    relevant_postings = position_words.shared_with(
        hits.select(*POSTING_FIELDS).distinct()
    )
    return (
        _count_overlapping_pairs(
            _aggregate_titles(hits, position_words), _aggregate_positions(candidates)
        )
        .unionByName(
            candidates.selectExpr("count(1) AS candidates"), allowMissingColumns=True
        )
        .unionByName(
            relevant_postings.selectExpr("count(1) AS kept"), allowMissingColumns=True
        )
        .selectExpr(
            "max(candidates) AS candidates", "max(pairs) AS pairs", "max(kept) AS kept"
        )
        .selectExpr(
            """stack(4, 'candidates', candidates, 'overlapping_pairs', pairs,
                        'kept_postings', kept, 'pairs_to_score', candidates * kept) AS (stage, n)"""
        )
    )
