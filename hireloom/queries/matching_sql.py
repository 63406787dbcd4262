"""DuckDB reference SQL for the matching queries, using brute-force scoring of every pair."""

from hireloom.queries.common_sql import (
    CANDIDATES,
    POSTING_COLUMNS_SQL,
    cosine_similarity_sql,
    text_embeddings_sql,
    json_records_sql,
    has_common_word_sql,
    resume_embeddings_sql,
)
from hireloom.queries.ingest_sql import FILE_POSTINGS, INGEST_POSTINGS
from hireloom.queries.market_sql import RECENT_POSTINGS
from hireloom.queries.model_sql import PREDICT_MATCH_SCORES

_STORED = "SELECT * FROM stored_postings"
_OVERLAP = has_common_word_sql("title", "job_position_name")


def _relevant_postings_sql(postings: str, candidates: str = CANDIDATES) -> str:
    return f"""
        SELECT DISTINCT {POSTING_COLUMNS_SQL} FROM ({postings})
        SEMI JOIN (SELECT DISTINCT job_position_name FROM ({candidates})) ON {_OVERLAP}"""


def _scored_pairs_sql(postings: str, candidates: str = CANDIDATES) -> str:
    return f"""
        WITH offered AS MATERIALIZED ({postings})
        SELECT asking.*, id, title, company,
               {cosine_similarity_sql("embedding", "objective_embedding")} AS description_match,
               {cosine_similarity_sql("embedding", "skills_embedding")} AS skills_match,
               {cosine_similarity_sql("responsibilities_embedding", "objective_embedding")} AS responsibilities_match,
               0.4 * description_match + 0.4 * skills_match + 0.2 * responsibilities_match AS match_score
        FROM offered
        JOIN ({text_embeddings_sql("SELECT description FROM offered")}) ON text = coalesce(description, '')
        CROSS JOIN ({resume_embeddings_sql(candidates)}) AS asking"""


def _rank(partition_key: str, tiebreakers: str) -> str:
    return f"CAST(row_number() OVER (PARTITION BY {partition_key} ORDER BY round(match_score, 6) DESC, {tiebreakers}) AS INTEGER)"


def _top_ten_sql(pairs: str) -> str:
    return f"""
        SELECT candidate_id, {_rank("candidate_id", "id")} AS rank, id, match_score
        FROM ({pairs}) QUALIFY rank <= 10"""


def _recommendations_sql(pairs: str, extra_columns: str = "") -> str:
    return f"""
        SELECT candidate_id, {_rank("candidate_id", "id NULLS LAST, title, company")} AS rank,
               id, title, company, match_score {extra_columns}
        FROM (SELECT * REPLACE (lower(coalesce(title, '')) AS title, coalesce(company, '') AS company) FROM ({pairs}))
        QUALIFY rank <= 10"""


_PREDICTED_CANDIDATES = f"""
    SELECT resumes.*, prediction AS predicted_score
    FROM resumes JOIN ({PREDICT_MATCH_SCORES}) USING (candidate_id) WHERE prediction > 0.85"""

_FILE_CANDIDATES = f"""
    SELECT file_id, record_no, [file_id, record_no] AS candidate_id, record ->> 'career_objective' AS career_objective,
           CAST(record -> 'skills' AS VARCHAR[]) AS skills, record ->> '/responsibilities.1' AS responsibilities_1,
           record ->> ('/' || chr(65279) || 'job_position_name') AS job_position_name
    FROM ({json_records_sql("resumes_json")}) WHERE CAST(record ->> 'matched_score' AS DOUBLE) > 0.85"""

_STORED_AND_NEW = f"""
    {_STORED} UNION ALL
    SELECT {POSTING_COLUMNS_SQL} FROM posting_hits WHERE id != 0 AND id NOT IN (SELECT id FROM stored_postings)
    QUALIFY hit_id = min(hit_id) OVER (PARTITION BY id)"""

PREPARE_CANDIDATES = f"""
    SELECT candidate_id, coalesce(lower(job_position_name), 'unknown position') AS job_position_name,
           coalesce(array_to_string(skills, ' '), '') AS skills_text,
           career_objective, responsibilities_1, matched_score
    FROM ({CANDIDATES})"""

RELEVANT_POSTINGS = _relevant_postings_sql("SELECT * FROM posting_hits")

WORD_OVERLAP_PAIRS = f"""
    SELECT title, job_position_name,
           list_sort(list_intersect(string_split(title, ' '), string_split(job_position_name, ' '))) AS shared_words,
           hits, candidates, hits * candidates AS pairs
    FROM (SELECT title, count(*) AS hits FROM posting_hits GROUP BY ALL)
    JOIN (SELECT job_position_name, count(*) AS candidates FROM ({CANDIDATES}) GROUP BY ALL) ON {_OVERLAP}"""

MATCH_FUNNEL_COUNTS = f"""
    SELECT unnest(['candidates', 'overlapping_pairs', 'kept_postings', 'pairs_to_score']) AS stage,
           unnest([candidates, pairs, kept, candidates * kept]) AS n
    FROM (SELECT (SELECT count(*) FROM ({CANDIDATES})) AS candidates,
                 (SELECT count(*) FROM posting_hits JOIN ({CANDIDATES}) ON {_OVERLAP}) AS pairs,
                 (SELECT count(*) FROM ({RELEVANT_POSTINGS})) AS kept)"""

RECOMMEND_JOBS = _recommendations_sql(_scored_pairs_sql(RELEVANT_POSTINGS))
RECOMMEND_JOBS_STREAM = _recommendations_sql(_scored_pairs_sql(_STORED))
RECOMMEND_RECENT_REGIONAL = _recommendations_sql(_scored_pairs_sql(RECENT_POSTINGS))
RECOMMEND_WITHIN_OVERLAP = _recommendations_sql(
    f"SELECT * FROM ({_scored_pairs_sql(_STORED)}) WHERE {_OVERLAP}"
)
INGEST_AND_RECOMMEND = _recommendations_sql(
    _scored_pairs_sql(_relevant_postings_sql(INGEST_POSTINGS))
)

RECOMMEND_BY_PREDICTED_SCORE = _recommendations_sql(
    _scored_pairs_sql(
        _relevant_postings_sql(_STORED, _PREDICTED_CANDIDATES), _PREDICTED_CANDIDATES
    ),
    ", predicted_score",
)

# Candidate ids are arbitrary for resumes loaded from files, so this query omits them.
LISTS_BY_FILE_RECORD = f"""
    SELECT file_id, record_no, rank, id, title, company, match_score
    FROM ({_recommendations_sql(_scored_pairs_sql(_relevant_postings_sql(FILE_POSTINGS, _FILE_CANDIDATES), _FILE_CANDIDATES), ", file_id, record_no")})"""

TOP_MATCHES_STREAM = _top_ten_sql(
    f"""SELECT candidate_id, id, max(match_score) AS match_score
        FROM ({_scored_pairs_sql("SELECT * FROM posting_hits WHERE id != 0")}) GROUP BY ALL"""
)

REFRESH_RECOMMENDATIONS = f"""
    SELECT refreshed.*, earlier.rank AS previous_rank
    FROM ({_top_ten_sql(_scored_pairs_sql(_STORED_AND_NEW))}) AS refreshed
    LEFT JOIN ({_top_ten_sql(_scored_pairs_sql(_STORED))}) AS earlier USING (candidate_id, id)"""

TOP_CANDIDATES_PER_POSTING = f"""
    SELECT id, {_rank("id", "candidate_id")} AS rank, candidate_id, match_score
    FROM ({_scored_pairs_sql(_STORED)}) QUALIFY rank <= 10"""

STRONG_MATCHES = f"""
    SELECT candidate_id, id, description_match, skills_match, responsibilities_match, match_score
    FROM ({_scored_pairs_sql(_STORED)}) WHERE round(match_score, 6) >= 0.75"""

MATCH_SCORE_HISTOGRAM = f"""
    SELECT CAST(floor(round(match_score * 1000000) / 50000) AS INTEGER) AS bucket, count(*) AS pairs
    FROM ({_scored_pairs_sql(_STORED)}) GROUP BY bucket"""

COMPANY_EXPOSURE = f"""
    SELECT company, count(*) AS slots, count(DISTINCT candidate_id) AS candidates,
           count(*) FILTER (rank = 1) AS first_places, avg(match_score) AS avg_score
    FROM ({RECOMMEND_JOBS}) GROUP BY company"""


def _mean_rank_sql(value: str) -> str:
    partition_clause = "PARTITION BY scope, job_position_name"
    return f"rank() OVER ({partition_clause} ORDER BY {value}) + (count(*) OVER ({partition_clause}, {value}) - 1) / 2"


EVALUATE_RECOMMENDER = f"""
    WITH scored AS (
        SELECT job_position_name, matched_score,
               round(0.6 * {cosine_similarity_sql("responsibilities_embedding", "objective_embedding")}
                     + 0.4 * {cosine_similarity_sql("responsibilities_embedding", "skills_embedding")}, 6) AS text_score
        FROM ({resume_embeddings_sql("SELECT * FROM resumes WHERE isfinite(matched_score)")})),
    ranked AS (
        SELECT *, {_mean_rank_sql("text_score")} AS text_rank, {_mean_rank_sql("matched_score")} AS label_rank
        FROM (SELECT 'position' AS scope, * FROM scored
              UNION ALL SELECT 'all', NULL, matched_score, text_score FROM scored))
    SELECT scope, job_position_name, count(text_rank) AS n, count(*) FILTER (matched_score > 0.85) AS strong,
           (SELECT avg((sign(high.text_score - low.text_score) + 1) / 2)
            FROM ranked AS high, ranked AS low
            WHERE high.matched_score > 0.85 AND low.matched_score <= 0.85
              AND high.scope = own.scope AND high.job_position_name IS NOT DISTINCT FROM own.job_position_name
              AND low.scope = own.scope AND low.job_position_name IS NOT DISTINCT FROM own.job_position_name) AS auc,
           nullif(corr(text_rank, label_rank), 'NaN') AS rank_correlation
    FROM (SELECT * FROM ranked UNION ALL BY NAME SELECT 'all' AS scope) AS own
    GROUP BY scope, job_position_name"""
