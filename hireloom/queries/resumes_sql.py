"""DuckDB reference SQL for the resume queries."""

from hireloom.queries.common_sql import HELD_SKILLS, REQUIRED_SKILLS


def _value_counts_sql(
    array_column: str, value_expr: str, alias: str, condition: str = "true"
) -> str:
    return f"""
        SELECT {value_expr} AS {alias}, count(*) AS count FROM (SELECT unnest({array_column}) AS entry FROM resumes)
        WHERE {condition} GROUP BY ALL ORDER BY count DESC, {alias} NULLS LAST"""


def _top_five_sql(array_column: str, value_expr: str, alias: str) -> str:
    return f"""
        SELECT CAST(row_number() OVER (ORDER BY count DESC, {alias} NULLS LAST) AS INTEGER) AS rank, *
        FROM ({_value_counts_sql(array_column, value_expr, alias)}) ORDER BY rank LIMIT 5"""


def _normalize_tokens_sql(text: str) -> str:
    return f"' ' || lower(array_to_string(regexp_extract_all({text}, '[A-Za-z0-9+#]+'), ' ')) || ' '"


SKILL_COUNTS = _value_counts_sql("skills", "entry", "skill")
TOP_SKILLS = _top_five_sql("skills", "entry", "skill")
TOP_LANGUAGES = _top_five_sql("languages", "entry.languages", "language")
TOP_DEGREES = _top_five_sql("education", "entry.degree_names", "degree")
LANGUAGE_PROFICIENCY = _value_counts_sql(
    "languages", "entry.proficiency_levels", "level", "entry.languages = 'English'"
)

TOP_MAJORS = f"""
    SELECT major, count FROM ({_top_five_sql("education", "entry.major_field_of_studies", "major")})
    WHERE major IS NOT NULL ORDER BY rank"""

TOP_STATED_MAJORS = (
    _value_counts_sql(
        "education", "entry.major_field_of_studies", "major", "major != 'N/A'"
    )
    + " LIMIT 5"
)

RESUME_REPORT = f"""
    SELECT * FROM (
        SELECT 'Top Skills' AS report, skill AS category, count FROM ({TOP_SKILLS})
        UNION ALL SELECT 'Top Language Known', language, count FROM ({TOP_LANGUAGES})
        UNION ALL SELECT 'English Proficiency Level', level, count FROM ({LANGUAGE_PROFICIENCY})
        UNION ALL SELECT 'Major Field of Study', major, count FROM ({TOP_MAJORS})
        UNION ALL SELECT 'Popular Education-Degree', degree, count FROM ({TOP_DEGREES}))
    WHERE category IS NOT NULL"""

RESUME_REPORT_STREAM = RESUME_REPORT

EXPERIENCE_ROWS = """
    SELECT candidate_id, CAST(unnest(range(len(experience))) AS INTEGER) AS entry_no,
           * EXCLUDE (candidate_id) REPLACE (unnest(experience) AS experience)
    FROM resumes"""

SCORE_BY_EDUCATION_COUNT = """
    SELECT CAST(coalesce(len(education), 0) AS INTEGER) AS num_edu,
           avg(matched_score) FILTER (NOT isnan(matched_score)) AS avg_score
    FROM resumes GROUP BY ALL ORDER BY avg_score DESC NULLS LAST, num_edu"""

SKILL_GAPS = f"""
    SELECT candidate_id, CAST(len(required) AS INTEGER) AS required_count,
           list_sort(list_filter(required, lambda skill: NOT list_contains(held, skill))) AS missing_skills,
           len(list_intersect(required, held)) / nullif(len(required), 0) AS coverage
    FROM (SELECT candidate_id, {HELD_SKILLS} AS held, {REQUIRED_SKILLS} AS required FROM resumes)"""

SKILL_SUPPLY_DEMAND = f"""
    WITH named AS (
        SELECT skill, count(*) FILTER (held) AS held_by, count(*) FILTER (NOT held) AS required_by,
               {_normalize_tokens_sql("skill")} AS phrase
        FROM (SELECT unnest({HELD_SKILLS}) AS skill, true AS held FROM resumes
              UNION ALL SELECT unnest({REQUIRED_SKILLS}), false FROM resumes)
        GROUP BY skill),
    described AS MATERIALIZED (SELECT id, {_normalize_tokens_sql("description")} AS text FROM stored_postings)
    SELECT skill, held_by, required_by, count(id) AS postings
    FROM named LEFT JOIN described ON trim(phrase) != '' AND contains(text, phrase)
    GROUP BY ALL"""
