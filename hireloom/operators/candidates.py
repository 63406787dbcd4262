"""Candidate selection, and embedding of the three text fields used for matching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.functions.resumes import score_or_null, skills_text
from hireloom.functions.vectors import cosine_similarity
from hireloom.operators.encoders import TextEncoder

# The labelled score a candidate must exceed, and the placeholder for a missing target position.
MIN_SCORE = 0.85
UNKNOWN_POSITION = "Unknown Position"

_EMBEDDING_SOURCE_COLUMNS = {
    "objective_embedding": "career_objective",
    "skills_embedding": "skills_text",
    "responsibilities_embedding": "responsibilities_1",
}
CANDIDATE_TEXT_COLUMNS = tuple(_EMBEDDING_SOURCE_COLUMNS.values())


def strong(resumes_df: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Filter resumes to candidates: those whose labelled score is strictly above ``min_score``."""
    return resumes_df.filter(
        (F.col("matched_score") > min_score) & score_or_null().isNotNull()
    )


def prepared(candidates_df: DataFrame) -> DataFrame:
    """Return candidates with a lowercased position and the three text columns used as encoder input."""
    position = F.lower(F.coalesce("job_position_name", F.lit(UNKNOWN_POSITION)))
    return candidates_df.select(
        "candidate_id",
        position.alias("job_position_name"),
        skills_text().alias("skills_text"),
        "career_objective",
        "responsibilities_1",
        "matched_score",
    )


def select_candidate_texts(resumes_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``extra_cols`` followed by the three candidate text columns."""
    return resumes_df.withColumn("skills_text", skills_text()).select(
        *extra_cols, *CANDIDATE_TEXT_COLUMNS
    )


def embed_candidate_texts(texts_df: DataFrame, encoder: TextEncoder) -> DataFrame:
    """Replace the three candidate text columns with their embeddings."""
    return encoder.embed(texts_df, _EMBEDDING_SOURCE_COLUMNS).drop(
        *CANDIDATE_TEXT_COLUMNS
    )


def resume_embeddings(resumes_df: DataFrame, encoder: TextEncoder) -> DataFrame:
    """Embed each resume's objective, skills and target responsibilities."""
    return embed_candidate_texts(
        select_candidate_texts(resumes_df, "candidate_id"), encoder
    )


def objective_fit(resumes_df: DataFrame, encoder: TextEncoder) -> DataFrame:
    """Compute the cosine similarity between each resume's objective and its target position's responsibilities."""
    similarity = cosine_similarity("responsibilities_embedding", "objective_embedding")
    return resume_embeddings(resumes_df, encoder).select(
        "candidate_id", similarity.alias("responsibilities_match")
    )


def embed_matching_texts(
    postings_df: DataFrame, resumes_df: DataFrame, encoder: TextEncoder
) -> DataFrame:
    """Embed every posting and resume text used for matching, as rows of (owner_id, field, embedding)."""
    descriptions_df = postings_df.selectExpr(
        "id AS owner_id", "'description' AS field", "description AS text"
    )
    resume_texts_df = select_candidate_texts(resumes_df, "candidate_id").unpivot(
        "candidate_id", list(CANDIDATE_TEXT_COLUMNS), "field", "text"
    )
    return encoder.embed(
        descriptions_df.union(resume_texts_df), {"embedding": "text"}
    ).drop("text")
