"""DuckDB reference SQL for the embedding queries."""

from hireloom.queries.common_sql import (
    cosine_similarity_sql,
    text_embeddings_sql,
    resume_embeddings_sql,
)

_RESUMES_WITH_EMBEDDINGS = resume_embeddings_sql("SELECT * FROM resumes")

EMBED_POSTINGS = f"""
    SELECT id, CAST(embedding AS FLOAT[]) AS embedding
    FROM stored_postings
    JOIN ({text_embeddings_sql("SELECT description FROM stored_postings")}) ON text = coalesce(description, '')"""

EMBED_RESUMES = f"SELECT candidate_id, CAST(COLUMNS('_embedding$') AS FLOAT[]) FROM ({_RESUMES_WITH_EMBEDDINGS})"

OBJECTIVE_FIT = f"""
    SELECT candidate_id, {cosine_similarity_sql("responsibilities_embedding", "objective_embedding")} AS responsibilities_match
    FROM ({_RESUMES_WITH_EMBEDDINGS})"""

REFRESH_EMBEDDING_STORE = f"""
    WITH store AS (
        SELECT description, bool_and(is_new) AS is_new
        FROM (SELECT description, false AS is_new FROM stored_postings
              UNION ALL SELECT description, true FROM posting_hits)
        WHERE description IS NOT NULL GROUP BY description)
    SELECT description, is_new, CAST(embedding AS FLOAT[]) AS embedding
    FROM store JOIN ({text_embeddings_sql("SELECT description FROM store")}) ON text = description"""
