"""Streaming recommendation updates for incoming resumes and postings."""

from pyspark.sql import DataFrame

from hireloom.operators.candidates import MIN_SCORE, strong
from hireloom.operators.hits import VALID_ID_PREDICATE
from hireloom.operators.joins import find_existing_keys
from hireloom.operators.matching import Matcher, select_display_columns
from hireloom.operators.ranking import deduplicate_by_key
from hireloom.runtime import materialize
from hireloom.schemas import RANKED_MATCH_SCHEMA, RECOMMENDATION_SCHEMA
from hireloom.sources.output import OutputTable
from hireloom.streaming.batches import run_batches


def stream_recommendations(
    resumes: DataFrame,
    postings: DataFrame,
    matcher: Matcher,
    path: str,
    checkpoint: str,
    min_score: float = MIN_SCORE,
    every: str | None = None,
) -> DataFrame:
    """Append recommendations for each streamed resume that passes ``min_score``, and return the full table.

    Postings are encoded once and reused across batches. Candidates who already have recommendations are
    skipped, which handles both replayed batches and duplicate resumes.
    """
    table = OutputTable(resumes.sparkSession, path, RECOMMENDATION_SCHEMA)
    posting_index = matcher.index(select_display_columns(postings))

    def append_recommendations(batch_df: DataFrame) -> None:
        existing_ids_df = find_existing_keys(
            table.read().filter("rank = 1"), batch_df, "candidate_id"
        )
        new_resumes_df = deduplicate_by_key(
            batch_df, "candidate_id", ["submitted_at"]
        ).join(existing_ids_df, "candidate_id", "left_anti")
        table.append_batch(
            matcher.search(matcher.profiles(materialize(new_resumes_df)), posting_index)
        )

    required_columns = (
        "candidate_id",
        "submitted_at",
        "career_objective",
        "skills",
        "responsibilities_1",
    )
    run_batches(
        strong(resumes, min_score).select(*required_columns),
        append_recommendations,
        checkpoint,
        every=every,
    )
    return table.read()


def stream_best_matches(
    hits: DataFrame,
    resumes: DataFrame,
    matcher: Matcher,
    path: str,
    checkpoint: str,
    min_score: float = MIN_SCORE,
    every: str | None = None,
) -> DataFrame:
    """Merge each micro-batch of hits into every candidate's top matches, and return the full table.

    Scores never decrease, so an evicted posting cannot re-enter with its old score and the output table
    is the only state needed. Each batch upserts only the ranks that changed.
    """
    table = OutputTable(
        hits.sparkSession, path, RANKED_MATCH_SCHEMA, key=("candidate_id", "rank")
    )
    candidate_profiles = matcher.profiles(strong(resumes, min_score))

    def upsert_matches(batch_df: DataFrame) -> None:
        table.append_batch(
            matcher.changed_ranks(candidate_profiles, table.read(), batch_df)
        )

    run_batches(
        hits.filter(VALID_ID_PREDICATE).select("id", "description"),
        upsert_matches,
        checkpoint,
        every=every,
    )
    return table.read()
