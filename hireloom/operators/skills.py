"""Compare the skills listed on resumes with those required by positions and mentioned in postings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.functions.evaluation import once
from hireloom.functions.resumes import distinct_resume_skills, required_skills
from hireloom.functions.text import digest, tokens
from hireloom.operators.features import explode_skill_terms
from hireloom.operators.joins import skew_aware_join
from hireloom.runtime import broadcast_if_small, materialize, materialize_with_metrics

# Treat these symbols as token characters, so that C, C++ and C# remain distinct.
_SKILL_SYMBOLS = "+#"
# Join descriptions to skills on a prefix of this many tokens; longer skills are verified where the prefix matches.
_PREFIX_TOKENS = 4


def skill_gaps(resumes: DataFrame) -> DataFrame:
    """Return the required skills missing from each resume, and the fraction of required skills that it covers."""
    return (
        resumes.select(
            "candidate_id",
            required_skills().alias("required"),
            distinct_resume_skills().alias("held"),
        )
        .selectExpr(
            "candidate_id",
            "array_size(required) AS required_count",
            "sort_array(array_except(required, held)) AS missing_skills",
        )
        .withColumn(
            "coverage",
            F.expr(
                "try_divide(required_count - array_size(missing_skills), required_count)"
            ),
        )
    )


def compute_supply_and_demand(resumes: DataFrame, postings: DataFrame) -> DataFrame:
    """For each skill, count the resumes listing it, the target positions requiring it and the postings mentioning it."""
    skills, metrics = materialize_with_metrics(
        explode_skill_terms(resumes)
        .groupBy(F.col("term").alias("skill"))
        .agg(
            F.expr("count_if(side = 'held') AS held_by"),
            F.expr("count_if(side = 'required') AS required_by"),
        )
        .select("*", once(tokens("skill", _SKILL_SYMBOLS)).alias("tokens"))
        .withColumns({"phrase": digest("tokens"), "length": F.array_size("tokens")})
        .withColumn("tokens", F.slice("tokens", 1, _PREFIX_TOKENS)),
        longest=F.expr("coalesce(max(length), 0)"),
    )
    descriptions = postings.select(
        "id", once(tokens("description", _SKILL_SYMBOLS)).alias("words")
    )
    matches = _find_prefix_matches(
        descriptions, skills.filter("length > 0").select("tokens", "length")
    )
    if metrics["longest"] > _PREFIX_TOKENS:
        matches = _expand_prefix_matches(materialize(matches), postings)
    phrase_hashes = broadcast_if_small(skills.select("phrase").distinct())
    mention_counts = (
        matches.select("id", digest("tokens").alias("phrase"))
        .join(phrase_hashes, "phrase", "left_semi")
        .groupBy("phrase")
        .agg(F.count_distinct("id").alias("postings"))
    )
    return skew_aware_join(skills, mention_counts, ["phrase"], "left").selectExpr(
        "skill", "held_by", "required_by", "coalesce(postings, 0) AS postings"
    )


def _find_prefix_matches(descriptions: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Find each position (``place``) in a description whose ``tokens`` match a skill prefix, with the skill's ``length``.

    Candidate n-grams are generated only for the first token and size of a known prefix.
    """
    first_tokens = prefixes.selectExpr(
        "tokens[0] AS token", "array_size(tokens) AS size"
    ).distinct()
    return (
        descriptions.selectExpr("id", "words", "posexplode(words) AS (place, token)")
        .selectExpr(
            "id",
            "place",
            "token",
            f"slice(words, place + 1, {_PREFIX_TOKENS}) AS ahead",
        )
        .join(broadcast_if_small(first_tokens), "token")
        .selectExpr("id", "place", "slice(ahead, 1, size) AS tokens")
        .join(broadcast_if_small(prefixes.distinct()), "tokens")
    )


def _expand_prefix_matches(matches: DataFrame, postings: DataFrame) -> DataFrame:
    """Extend prefix matches to the full skill length as (id, tokens), re-tokenizing only the affected postings."""
    is_complete = F.col("length") <= _PREFIX_TOKENS
    spans = (
        matches.filter(~is_complete)
        .groupBy("id")
        .agg(F.expr("collect_list(struct(place, length)) AS spans"))
    )
    return (
        postings.join(broadcast_if_small(spans), "id")
        .select(
            "id", "spans", once(tokens("description", _SKILL_SYMBOLS)).alias("words")
        )
        .selectExpr("id", "words", "inline(spans)")
        .selectExpr("id", "slice(words, place + 1, length) AS tokens")
        .union(matches.filter(is_complete).select("id", "tokens"))
    )
