"""DuckDB reference SQL for the feature and scoring queries."""

from functools import reduce

from hireloom.queries.common_sql import HELD_SKILLS, REQUIRED_SKILLS

_SKILL_MENTIONS = """
    SELECT * FROM (
        SELECT candidate_id, 'held' AS side, unnest(skills) AS term, unnest(range(len(skills))) AS place FROM resumes
        UNION ALL
        SELECT candidate_id, 'required', unnest(lines), unnest(range(len(lines)))
        FROM (SELECT candidate_id, string_split(skills_required, chr(10)) AS lines FROM resumes))
    WHERE term IS NOT NULL AND (side = 'held' OR term != '')"""

_SKILL_INPUTS = f"""
    SELECT candidate_id, 'held' AS kind, unnest({HELD_SKILLS}) AS name, 1.0::DOUBLE AS signal FROM resumes
    UNION ALL SELECT candidate_id, 'required', unnest({REQUIRED_SKILLS}), 1 FROM resumes"""


def _forward_layer_sql(inputs: str, layer: int) -> str:
    return f"""
        SELECT candidate_id, 'unit' AS kind, CAST(unit AS VARCHAR) AS name, sum(greatest(signal, 0) * weight) AS signal
        FROM ({inputs} UNION ALL SELECT candidate_id, 'bias', 'bias', 1 FROM resumes)
        JOIN (SELECT kind, name, unnest(weights) AS weight, unnest(range(len(weights))) AS unit
              FROM model_weights WHERE layer = {layer}) USING (kind, name)
        GROUP BY candidate_id, unit"""


SKILL_VOCABULARY = f"""
    SELECT side, term,
           CAST(row_number() OVER (PARTITION BY side ORDER BY min([candidate_id, place])) - 1 AS INTEGER) AS term_index
    FROM ({_SKILL_MENTIONS}) GROUP BY side, term"""

SKILL_FEATURES = f"""
    WITH vocabulary AS (
        SELECT side, term, CAST(row_number() OVER (ORDER BY side, term_index) - 1 AS INTEGER) AS feature
        FROM ({SKILL_VOCABULARY})),
    encoded AS (
        SELECT candidate_id, list_sort(list(DISTINCT feature)) AS active
        FROM ({_SKILL_MENTIONS}) JOIN vocabulary USING (side, term) GROUP BY candidate_id)
    SELECT candidate_id, (SELECT CAST(count(*) AS INTEGER) FROM vocabulary) AS num_features,
           coalesce(active, []) AS active, CASE WHEN NOT isnan(matched_score) THEN matched_score END AS label
    FROM resumes LEFT JOIN encoded USING (candidate_id)"""

PREDICT_MATCH_SCORES = f"""
    SELECT candidate_id, signal AS prediction FROM ({reduce(_forward_layer_sql, range(1, 6), _SKILL_INPUTS)})"""

MATCH_MODEL_ERROR = f"""
    SELECT job_position_name, count(*) AS n, avg(pow(prediction - matched_score, 2)) AS mse
    FROM resumes JOIN ({PREDICT_MATCH_SCORES}) USING (candidate_id)
    WHERE isfinite(matched_score) GROUP BY job_position_name"""
