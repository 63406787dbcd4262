"""DuckDB SQL fragments shared by the reference queries."""

from hireloom.functions.text import MISSING_TOKENS
from hireloom.schemas import POSTING_FIELDS

POSTING_COLUMNS_SQL = ", ".join(POSTING_FIELDS)
CANDIDATES = (
    "SELECT * FROM resumes WHERE matched_score > 0.85 AND NOT isnan(matched_score)"
)
HELD_SKILLS = "list_distinct(coalesce(skills, []))"
REQUIRED_SKILLS = "list_distinct(list_filter(string_split(coalesce(skills_required, ''), chr(10)), lambda line: line != ''))"

_MISSING_TOKENS_SQL = ", ".join(f"'{token}'" for token in MISSING_TOKENS)


def present(cell: str) -> str:
    """Return SQL that replaces missing-value tokens in ``cell`` with null."""
    return f"CASE WHEN {cell} NOT IN ({_MISSING_TOKENS_SQL}) THEN {cell} END"


def bigint_or_null_sql(text: str) -> str:
    """Return SQL that parses ``text`` as a 64-bit integer, or null if it is invalid."""
    return f"CASE WHEN regexp_full_match({text}, '-?[0-9]+') THEN TRY_CAST({text} AS BIGINT) END"


def has_common_word_sql(title: str, position: str) -> str:
    """Return a SQL predicate that checks whether two strings have a word in common."""
    return f"list_has_any(string_split({title}, ' '), string_split({position}, ' '))"


def json_objects_sql(value: str) -> str:
    """Return SQL that converts a JSON array of objects to a list, and any other JSON value to null."""
    return f"""
        CASE WHEN json_type({value}) = 'ARRAY'
              AND len(list_filter(json_type({value}, '$[*]'), lambda kind: kind != 'OBJECT')) = 0
             THEN json_extract({value}, '$[*]') END"""


def json_files_sql(kind: str) -> str:
    """Return a query for the landed files of ``kind`` with their parsed ``objects`` (null for invalid files)."""
    return f"""
        SELECT *, {json_objects_sql("document")} AS objects
        FROM (SELECT *, TRY_CAST(content AS JSON) AS document FROM landed_files WHERE kind = '{kind}')"""


def json_records_sql(kind: str) -> str:
    """Return a query with one row per ``record`` in the valid landed files of ``kind``."""
    return f"""
        SELECT file_id, CAST(unnest(range(len(objects))) AS INTEGER) AS record_no, unnest(objects) AS record
        FROM ({json_files_sql(kind)})"""


def text_embeddings_sql(texts_query: str) -> str:
    """Return a query for each distinct ``text`` in ``texts_query`` and its ``embedding``, treating null as ''."""
    return f"""
        WITH texts AS (SELECT DISTINCT coalesce(text, '') AS text FROM ({texts_query}) AS given (text)),
        numbered AS MATERIALIZED (SELECT text, row_number() OVER () AS text_no FROM texts),
        used AS (
            SELECT text_no, lower(unnest(regexp_extract_all(text, '[A-Za-z0-9]+')[1:128])) AS token FROM numbered),
        sums AS (
            SELECT text_no, [{", ".join(f"sum(vector[{dim}]) / 128" for dim in range(1, 65))}] AS embedding
            FROM used JOIN token_vectors USING (token) GROUP BY text_no)
        SELECT text, CAST(coalesce(embedding, list_resize([0.0], 64, 0.0)) AS DOUBLE[64]) AS embedding
        FROM numbered LEFT JOIN sums USING (text_no)"""


def resume_embeddings_sql(resumes_query: str) -> str:
    """Return a query that adds objective, skills and responsibilities embeddings to ``resumes_query``."""
    return f"""
        WITH worded AS (SELECT *, coalesce(array_to_string(skills, ' '), '') AS skills_text FROM ({resumes_query})),
        vectors AS MATERIALIZED (
            {text_embeddings_sql("SELECT unnest([career_objective, skills_text, responsibilities_1]) FROM worded")})
        SELECT worded.*, o.embedding AS objective_embedding, s.embedding AS skills_embedding,
               r.embedding AS responsibilities_embedding
        FROM worded
        JOIN vectors AS o ON o.text = coalesce(career_objective, '')
        JOIN vectors AS s ON s.text = skills_text
        JOIN vectors AS r ON r.text = coalesce(responsibilities_1, '')"""


def cosine_similarity_sql(left: str, right: str) -> str:
    """Return SQL for the cosine similarity of two embeddings, or 0 if either is a zero vector."""
    norm_product = f"sqrt(array_inner_product({left}, {left}) * array_inner_product({right}, {right}))"
    return (
        f"coalesce(array_inner_product({left}, {right}) / nullif({norm_product}, 0), 0)"
    )
