"""Queries that match candidates to postings, using the encoder weights in ``token_vectors``."""

from pyspark.sql import DataFrame, SparkSession

from hireloom.operators import agreement, matching, overlap, paging
from hireloom.operators.candidates import prepared, strong
from hireloom.operators.hits import get_new_postings
from hireloom.operators.matching import Matcher
from hireloom.plans import recommend, workflows
from hireloom.plans.ingest import load_hits
from hireloom.queries.embeddings import load_default_encoder
from hireloom.queries.ingest import create_posting_table
from hireloom.queries.market import recent_postings
from hireloom.runtime import scratch_path, spread
from hireloom.schemas import RANKED_MATCH_SCHEMA
from hireloom.sources.output import OutputTable
from hireloom.sources.pages import make_replay_source
from hireloom.sources.tables import read_landed_files, read_table, stream_table
from hireloom.streaming import matches


def _create_matcher(spark: SparkSession, data_dir: str) -> Matcher:
    return Matcher(load_default_encoder(spark, data_dir))


def _read_resumes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "resumes")


def _read_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return strong(_read_resumes(spark, data_dir))


def _read_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posting_hits")


def _read_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_postings")


def recommend_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top 10 postings from the feed for each strong candidate."""
    return recommend.recommend(
        _read_hits(spark, data_dir),
        _read_resumes(spark, data_dir),
        _create_matcher(spark, data_dir),
    )


def recommend_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top 10 postings per strong candidate, reading both inputs directly from the landed JSON files."""
    posting_files, resume_files = (
        read_landed_files(spark, data_dir, dataset)
        for dataset in ("postings_json", "resumes_json")
    )
    return recommend.recommend_from_files(
        posting_files, resume_files, _create_matcher(spark, data_dir)
    )


def crawl_and_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top 10 crawled postings per strong candidate in the raw resume cells, staging both as JSON."""
    pages, locations = (
        read_table(spark, data_dir, name) for name in ("api_pages", "search_locations")
    )
    cells = spread(read_table(spark, data_dir, "resume_cells"))
    work_dir = scratch_path(spark, "workflow")
    return workflows.crawl_and_recommend(
        make_replay_source(pages),
        locations,
        cells,
        _create_matcher(spark, data_dir),
        work_dir,
    )


def ingest_and_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the recorded pages into the posting table, then recommend its top 10 distinct postings per candidate."""
    table = create_posting_table(spark, data_dir)
    load_hits(paging.extract_page_hits(read_table(spark, data_dir, "api_pages")), table)
    return recommend.recommend_from_table(
        table.read(), _read_resumes(spark, data_dir), _create_matcher(spark, data_dir)
    )


def recommend_recent_regional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each candidate's top 10 California postings from the last 30 days."""
    postings = matching.select_display_columns(recent_postings(spark, data_dir))
    return _create_matcher(spark, data_dir).best_postings(
        _read_candidates(spark, data_dir), postings
    )


def recommend_within_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each candidate's top 10 postings whose title shares a word with that candidate's target position."""
    return _create_matcher(spark, data_dir).best_overlapping_postings(
        _read_candidates(spark, data_dir), _read_postings(spark, data_dir)
    )


def recommend_by_predicted_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top 10 postings for each resume that the saved model scores as strong."""
    weights = read_table(spark, data_dir, "model_weights")
    return recommend.recommend_by_prediction(
        _read_postings(spark, data_dir),
        _read_resumes(spark, data_dir),
        weights,
        _create_matcher(spark, data_dir),
    )


def recommend_jobs_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 10 stored postings per candidate using approximate nearest neighbor search."""
    return _create_matcher(spark, data_dir).good_postings(
        _read_candidates(spark, data_dir), _read_postings(spark, data_dir)
    )


def recommend_jobs_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all resumes against the posting table and return the resulting recommendations."""
    return matches.stream_recommendations(
        stream_table(spark, data_dir, "resumes"),
        _read_postings(spark, data_dir),
        _create_matcher(spark, data_dir),
        scratch_path(spark, "lists"),
        scratch_path(spark, "progress"),
    )


def top_matches_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full feed and return each candidate's top 10 postings."""
    return matches.stream_best_matches(
        stream_table(spark, data_dir, "posting_hits"),
        _read_resumes(spark, data_dir),
        _create_matcher(spark, data_dir),
        scratch_path(spark, "lists"),
        scratch_path(spark, "progress"),
    )


def refresh_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed's new postings into the stored recommendations and return them with their previous ranks."""
    matcher = _create_matcher(spark, data_dir)
    stored_postings = _read_postings(spark, data_dir)
    table = OutputTable(spark, scratch_path(spark, "lists"), RANKED_MATCH_SCHEMA)
    candidates = matcher.profiles(_read_candidates(spark, data_dir))
    recommend.store_lists(candidates, stored_postings, matcher, table)
    new_postings = get_new_postings(
        _read_hits(spark, data_dir).select("id", "description", "hit_id"),
        stored_postings,
        ["hit_id"],
    )
    return recommend.refresh_lists(candidates, new_postings, matcher, table)


def top_candidates_per_posting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 candidates for each stored posting."""
    return _create_matcher(spark, data_dir).best_candidates(
        _read_postings(spark, data_dir), _read_candidates(spark, data_dir)
    )


def strong_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of candidate and stored posting that score at least 0.75, with their three similarity scores."""
    return _create_matcher(spark, data_dir).pairs_scoring(
        _read_candidates(spark, data_dir), _read_postings(spark, data_dir)
    )


def match_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of match scores across all candidates and stored postings, with a bucket width of 0.05."""
    return _create_matcher(spark, data_dir).score_histogram(
        _read_candidates(spark, data_dir), _read_postings(spark, data_dir)
    )


def evaluate_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure rank agreement between resume text scores and labels, per target position and overall."""
    return agreement.score_agreement(
        _read_resumes(spark, data_dir), _create_matcher(spark, data_dir)
    )


def company_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how often each company appears in the recommendations."""
    return matching.company_exposure(recommend_jobs(spark, data_dir))


def prepare_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strong candidates with their text fields preprocessed for the encoder."""
    return prepared(_read_candidates(spark, data_dir))


def word_overlap_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles and target positions that share words, with the hit-candidate pair count for each match."""
    return overlap.find_overlap_pairs(
        _read_hits(spark, data_dir), _read_candidates(spark, data_dir)
    )


def relevant_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct hits whose title shares a word with any candidate's target position."""
    return overlap.get_relevant_versions(
        _read_hits(spark, data_dir), _read_candidates(spark, data_dir)
    )


def match_funnel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count after each filter stage of a recommendation run."""
    return overlap.compute_funnel_counts(
        _read_hits(spark, data_dir), _read_candidates(spark, data_dir)
    )
