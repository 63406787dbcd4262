"""Match candidates and postings by text embedding similarity.

With unit embeddings d (description), o (objective), s (skills) and r (responsibilities) the score is

    w1 * d.o + w2 * d.s + w3 * r.o  =  d.(w1 * o + w2 * s) + w3 * r.o

so each candidate reduces to one vector plus an offset, and matching is an inner-product search.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.functions.arrays import to_matrix, normalize_rows
from hireloom.functions.evaluation import once
from hireloom.functions.scoring import (
    iter_candidate_blocks,
    count_score_buckets,
    level,
    level_lower_bound,
)
from hireloom.functions.text import digest, words
from hireloom.functions.vectors import cosine_similarity, inverse_norm
from hireloom.operators.candidates import (
    CANDIDATE_TEXT_COLUMNS,
    select_candidate_texts,
    embed_candidate_texts,
)
from hireloom.operators.encoders import TextEncoder
from hireloom.operators.joins import skew_aware_join
from hireloom.operators.overlap import PositionWords
from hireloom.operators.ranking import top_k_per_group
from hireloom.operators.search import (
    SearchTuning,
    VectorIndex,
    order_by_score_desc,
    to_points,
)
from hireloom.operators.tiles import materialize_salted
from hireloom.runtime import (
    CountedFrame,
    broadcast_if_small,
    run_concurrently,
    materialize,
)
from hireloom.schemas import EXPLAINED_MATCH_SCHEMA, RANKED_MATCH_SCHEMA


class SimilarityWeights(NamedTuple):
    """Weights of the three similarity components in the match score."""

    description: float = 0.4
    skills: float = 0.4
    responsibilities: float = 0.2


class TextProfiles(NamedTuple):
    """Rows grouped by identical text: each row's ``profile`` key, and one materialized vector per key."""

    members: DataFrame
    vectors: CountedFrame


def select_display_columns(postings: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the posting id, display-formatted title and company, description and any extra columns."""
    return postings.selectExpr(
        "id",
        "lower(coalesce(title, '')) AS title",
        "coalesce(company, '') AS company",
        "description",
        *extra_cols,
    )


def company_exposure(matches: DataFrame) -> DataFrame:
    """Aggregate recommendation slots, distinct candidates, rank-1 matches and mean score per company."""
    return matches.groupBy("company").agg(
        F.expr("count(1) AS slots"),
        F.count_distinct("candidate_id").alias("candidates"),
        F.expr("count_if(rank = 1) AS first_places"),
        F.avg("match_score").alias("avg_score"),
    )


def _group_by_profile(
    df: DataFrame, text_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with their text columns replaced by a ``profile`` hash, and the distinct texts with that hash."""
    profile = digest(*text_cols)
    members = df.withColumn("profile", profile).drop(*text_cols)
    return members, df.select(*text_cols).distinct().withColumn("profile", profile)


def _expand_profile_matches(members: DataFrame, matches: DataFrame) -> DataFrame:
    """Join each profile's matches back to all of its member rows."""
    member_cols = [name for name in members.columns if name != "profile"]
    item_cols = [
        name for name in matches.columns if name not in ("profile", "rank", "score")
    ]
    return skew_aware_join(members, matches, ["profile"]).selectExpr(
        *member_cols, "rank", *item_cols, "score AS match_score"
    )


@dataclass(frozen=True)
class Matcher:
    """Rank postings for candidates and vice versa, by score rounded to six decimals and then by id.

    Identical query texts are searched once, and postings that share a description are pruned to those that
    could reach the top k, so a large group of duplicates costs no more than a small one.
    """

    encoder: TextEncoder
    weights: SimilarityWeights = SimilarityWeights()
    list_length: int = 10
    tuning: SearchTuning = SearchTuning()

    def best_postings(
        self,
        candidates: DataFrame,
        postings: DataFrame,
        keys: Sequence[str] = ("candidate_id",),
    ) -> DataFrame:
        """Return the top-k postings per candidate: the candidate's ``keys``, rank, posting columns and score."""
        profiles, index = run_concurrently(
            candidates.sparkSession,
            lambda: self.profiles(candidates, keys),
            lambda: self.index(postings),
        )
        return self.search(profiles, index)

    def profiles(
        self, candidates: DataFrame, keys: Sequence[str] = ("candidate_id",)
    ) -> TextProfiles:
        """Encode candidates into profiles that can be reused across searches."""
        members, texts = _group_by_profile(
            select_candidate_texts(candidates, *keys), CANDIDATE_TEXT_COLUMNS
        )
        return TextProfiles(members, materialize_salted(self._candidate_vectors(texts)))

    def index(self, postings: DataFrame, *, versioned: bool = False) -> VectorIndex:
        """Encode postings into a vector index that can be reused across searches.

        Columns other than ``description`` act as tie-breakers, in order, and appear in the results. If
        ``versioned``, an id may have several descriptions but appears at most once per result list.
        """
        tiebreak_cols = [name for name in postings.columns if name != "description"]
        pruned = self._contenders(
            postings.distinct() if versioned else postings,
            ["description"],
            tiebreak_cols,
        )
        return VectorIndex(
            self._posting_vectors(pruned),
            tiebreak_cols,
            versioned=versioned,
            tuning=self.tuning,
        )

    def search(self, profiles: TextProfiles, index: VectorIndex) -> DataFrame:
        """Return the same result as ``best_postings`` for already encoded candidates and postings."""
        return _expand_profile_matches(
            profiles.members, index.top_k(profiles.vectors, self.list_length)
        )

    def refreshed(
        self, profiles: TextProfiles, previous_matches: DataFrame, postings: DataFrame
    ) -> DataFrame:
        """Merge new postings into ``previous_matches`` and add each ranked posting's ``previous_rank``.

        A posting that appears again keeps its higher score, so the merge is idempotent.
        """
        new_matches = self.search(
            profiles, self.index(postings.select("id", "description"), versioned=True)
        )
        return self._merged(previous_matches, new_matches).drop("previous_score")

    def changed_ranks(
        self, profiles: TextProfiles, previous_matches: DataFrame, postings: DataFrame
    ) -> DataFrame:
        """Return the rows of ``refreshed`` that differ from ``previous_matches``.

        The k-th score of each full list is used as a lower bound, so the search returns only postings that
        can enter the top k, and only the affected lists are re-ranked.
        """
        kth_scores = previous_matches.filter(F.col("rank") == self.list_length).select(
            "candidate_id", "match_score"
        )
        min_score = F.min(F.coalesce("match_score", F.lit(-np.inf))).alias("floor")
        thresholds = (
            profiles.members.join(kth_scores, "candidate_id", "left")
            .groupBy("profile")
            .agg(min_score)
        )
        bounded_profiles = TextProfiles(
            profiles.members,
            materialize_salted(profiles.vectors.frame.join(thresholds, "profile")),
        )
        new_matches = materialize(
            self.search(
                bounded_profiles,
                self.index(postings.select("id", "description"), versioned=True),
            )
        )
        affected = previous_matches.join(
            broadcast_if_small(new_matches.select("candidate_id").distinct()),
            "candidate_id",
            "left_semi",
        )
        changed = self._merged(affected, new_matches).filter(
            "NOT (rank <=> previous_rank AND match_score <=> previous_score)"
        )
        return changed.select(*RANKED_MATCH_SCHEMA.names)

    def good_postings(
        self, candidates: DataFrame, postings: DataFrame, recall: float = 0.97
    ) -> DataFrame:
        """Return approximate top-k postings at roughly the target ``recall``, scoring a small fraction of the pairs."""
        pruned = self._contenders(
            postings.select("id", "description"), ["description"], ["id"]
        )
        # Candidates are not deduplicated here, so duplicates have the same weight in the measured recall as in the result.
        candidate_vectors = self._candidate_vectors(
            select_candidate_texts(candidates, "candidate_id")
        )
        queries, index = self._stored(
            candidate_vectors, self._posting_vectors(pruned), ["id"]
        )
        matches = index.top_k_nearby(queries, self.list_length, recall)
        return matches.selectExpr("candidate_id", "rank", "id", "score AS match_score")

    def best_overlapping_postings(
        self, candidates: DataFrame, postings: DataFrame
    ) -> DataFrame:
        """Return each candidate's top-k postings among those whose title shares a word with their target position."""
        candidate_texts = select_candidate_texts(
            candidates, "candidate_id", "job_position_name"
        )
        members, texts = _group_by_profile(
            candidate_texts, ("job_position_name", *CANDIDATE_TEXT_COLUMNS)
        )
        tokenized = texts.withColumn(
            "words", F.array_distinct(words("job_position_name"))
        ).drop("job_position_name")
        relevant_postings = select_display_columns(
            PositionWords(candidates).shared_with(postings), "words"
        )
        pruned = self._contenders(relevant_postings, ["description", "words"], ["id"])
        queries, index = self._stored(
            self._candidate_vectors(tokenized), self._posting_vectors(pruned), ["id"]
        )
        return _expand_profile_matches(
            members, index.top_k_sharing(queries, "words", self.list_length)
        )

    def best_candidates(self, postings: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return the top-k candidates per posting."""
        members, texts = _group_by_profile(
            postings.select("id", "description"), ["description"]
        )
        tiebreak_cols = ["candidate_id"]
        pruned = self._contenders(
            select_candidate_texts(candidates, *tiebreak_cols),
            CANDIDATE_TEXT_COLUMNS,
            tiebreak_cols,
        )
        queries, index = self._stored(
            self._posting_vectors(texts), self._candidate_vectors(pruned), tiebreak_cols
        )
        return self.search(TextProfiles(members, queries), index)

    def pairs_scoring(
        self, candidates: DataFrame, postings: DataFrame, at_least: float = 0.75
    ) -> DataFrame:
        """Return every pair with a rounded score of ``at_least`` or higher, with its three similarity components."""
        extra_cols = (
            "objective_embedding",
            "skills_embedding",
            "responsibilities_match",
        )
        candidate_vectors = self._candidate_vectors(
            select_candidate_texts(candidates, "candidate_id"), extra_cols
        )
        queries, index = self._stored(
            candidate_vectors,
            self._posting_vectors(postings.select("id", "description")),
            ["id"],
        )
        return index.apply_reaching(
            queries,
            at_least,
            partial(_score_pairs_above_threshold, at_least),
            EXPLAINED_MATCH_SCHEMA,
        )

    def score_histogram(
        self, candidates: DataFrame, postings: DataFrame, buckets_per_unit: int = 20
    ) -> DataFrame:
        """Count pairs per score bucket. Identical texts are scored once, and tasks emit only counts."""
        candidate_vectors = self._candidate_vectors(
            select_candidate_texts(candidates).groupBy(*CANDIDATE_TEXT_COLUMNS).count()
        )
        queries, index = self._stored(
            candidate_vectors,
            self._posting_vectors(postings.groupBy("description").count()),
            [],
        )
        counts = index.all_tiles(queries).apply(
            partial(_count_pairs_by_bucket, buckets_per_unit), "bucket int, pairs long"
        )
        return counts.groupBy("bucket").agg(F.sum("pairs").alias("pairs"))

    def _merged(self, previous_matches: DataFrame, new_matches: DataFrame) -> DataFrame:
        merged = (
            previous_matches.selectExpr(
                *RANKED_MATCH_SCHEMA.names,
                "rank AS previous_rank",
                "match_score AS previous_score",
            )
            .unionByName(new_matches, allowMissingColumns=True)
            .repartition("candidate_id")
            .groupBy("candidate_id", "id")
            .agg(
                *(
                    F.max(name).alias(name)
                    for name in ("match_score", "previous_rank", "previous_score")
                )
            )
        )
        ranked = top_k_per_group(
            merged,
            ["candidate_id"],
            order_by_score_desc("match_score", ["id"]),
            self.list_length,
        )
        return ranked.select(
            *RANKED_MATCH_SCHEMA.names, "previous_rank", "previous_score"
        )

    def _stored(
        self, queries: DataFrame, items: DataFrame, tiebreak_cols: Sequence[str]
    ) -> tuple[CountedFrame, VectorIndex]:
        return run_concurrently(
            queries.sparkSession,
            lambda: materialize_salted(queries),
            lambda: VectorIndex(items, tiebreak_cols, tuning=self.tuning),
        )

    def _contenders(
        self, items: DataFrame, group_cols: Sequence[str], tiebreak_cols: Sequence[str]
    ) -> DataFrame:
        """Keep the first ``list_length`` items of each group that scores identically; the rest cannot reach the top k."""
        # Sort on a hash first to avoid comparing long texts with a common prefix.
        hashed = items.withColumn("text_hash", F.xxhash64(*group_cols))
        order = [*map(F.asc_nulls_last, tiebreak_cols)]
        return top_k_per_group(
            hashed, ["text_hash", *group_cols], order, self.list_length
        ).drop("text_hash", "rank")

    def _posting_vectors(self, postings: DataFrame) -> DataFrame:
        embedded = self.encoder.embed(postings, {"vector": "description"}).drop(
            "description"
        )
        return embedded.selectExpr("*", "true AS unit", "0D AS offset")

    def _candidate_vectors(
        self, texts: DataFrame, extra_cols: Sequence[str] = ()
    ) -> DataFrame:
        factors = F.struct(
            (inverse_norm("objective_embedding") * self.weights.description).alias(
                "objective_factor"
            ),
            (inverse_norm("skills_embedding") * self.weights.skills).alias(
                "skills_factor"
            ),
            cosine_similarity(
                "responsibilities_embedding", "objective_embedding"
            ).alias("responsibilities_match"),
        )
        weighted_sum_sql = "zip_with(objective_embedding, skills_embedding, (o, s) -> o * objective_factor + s * skills_factor)"
        return (
            embed_candidate_texts(texts, self.encoder)
            .select("*", once(factors).alias("factors"))
            .select("*", "factors.*")
            .select(
                *(name for name in texts.columns if name not in CANDIDATE_TEXT_COLUMNS),
                *extra_cols,
                F.expr(f"{weighted_sum_sql} AS vector"),
                F.expr("false AS unit"),
                (F.col("responsibilities_match") * self.weights.responsibilities).alias(
                    "offset"
                ),
            )
        )


def _score_pairs_above_threshold(
    at_least: float, candidates: pa.Table, runs: Iterable[pa.Table]
) -> Iterator[pa.Table]:
    """Yield the pairs that meet the score threshold in each batch of postings, one block at a time to bound memory."""
    query_points = to_points(candidates)
    thresholds = np.full(len(candidates), level_lower_bound(at_least))
    objectives, skills = (
        normalize_rows(to_matrix(candidates[f"{field}_embedding"]))
        for field in ("objective", "skills")
    )
    for postings in runs:
        item_points = to_points(postings)
        for block in iter_candidate_blocks(query_points, item_points, thresholds):
            mask = level(block.scores) >= level(at_least)
            pairs = block.pairs(mask)
            descriptions = item_points.vectors[block.items]
            yield pa.table(
                {
                    "candidate_id": candidates["candidate_id"].take(pairs.queries),
                    "id": postings["id"].take(pairs.items),
                    "description_match": (objectives[block.queries] @ descriptions.T)[
                        mask
                    ],
                    "skills_match": (skills[block.queries] @ descriptions.T)[mask],
                    "responsibilities_match": candidates["responsibilities_match"].take(
                        pairs.queries
                    ),
                    "match_score": pairs.scores,
                }
            )


def _count_pairs_by_bucket(
    buckets_per_unit: int, candidates: pa.Table, postings: pa.Table
) -> Iterator[pa.Table]:
    """Count a tile's pairs per score bucket, weighting each row by its duplicate ``count``."""
    candidates, postings = candidates.sort_by("count"), postings.sort_by("count")
    weighted_queries, weighted_items = (
        (to_points(table), table["count"].to_numpy())
        for table in (candidates, postings)
    )
    buckets, pair_counts = count_score_buckets(
        *weighted_queries, *weighted_items, buckets_per_unit
    )
    yield pa.table({"bucket": pa.array(buckets, pa.int32()), "pairs": pair_counts})
