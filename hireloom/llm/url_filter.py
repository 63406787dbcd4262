"""Allow and block rules for URLs, matched through hashed host-suffix and path-prefix expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.operators.joins import skew_aware_join, get_unique_column_name
from hireloom.runtime import broadcast_if_small

_URL_PARTS = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def _count_host_labels(host_col: str) -> Column:
    return F.size(F.split(host_col, r"\."))


def _hash_expression(
    expression: Column, prefix_bytes: int, digest_col: str
) -> tuple[Column, Column]:
    """Return an expression's hash prefix, used as the join key, and its full SHA-256 digest."""
    digest = F.unhex(F.sha2(expression, 256))
    return F.substring(digest, 1, prefix_bytes).alias("hash_prefix"), digest.alias(
        digest_col
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    path = F.coalesce("path", F.lit(""))
    return rules.filter(
        F.col("verdict").isin("allow", "block") & (F.col("host") != "")
    ).select(
        _ascii_lower(F.col("host")).alias("host"),
        F.when((path == "") | path.startswith("/"), path)
        .otherwise(F.concat(F.lit("/"), path))
        .alias("path"),
        "verdict",
    )


def _truncate_to_rule_scope(label_counts: list[int], path_lengths: list[int]) -> Column:
    """Truncate the host and path to the longest host suffix and path prefix that any rule can match."""
    return F.struct(
        F.substring_index("host", ".", -max(label_counts, default=0)).alias("host"),
        F.substring("path", 1, max(path_lengths, default=0)).alias("path"),
    )


def _expand_url_expressions(
    urls_df: DataFrame, label_counts: list[int], path_lengths: list[int]
) -> DataFrame:
    """Explode each (host, path) into its combinations of host suffix and path prefix of the given sizes."""

    def explode_sizes(sizes: list[int], max_size: Column) -> Column:
        return F.explode(
            F.filter(
                F.lit(sorted(sizes)).cast("array<int>"), lambda size: size <= max_size
            )
        )

    return (
        urls_df.withColumn(
            "labels", explode_sizes(label_counts, _count_host_labels("host"))
        )
        .withColumn("characters", explode_sizes(path_lengths, F.length("path")))
        .withColumn(
            "expression",
            F.expr(
                "concat(substring_index(host, '.', -labels), left(path, characters))"
            ),
        )
    )


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    url: str = "url",
    default: str = "allow",
    prefix_bytes: int = 4,
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and its ``verdict`` to every row of ``pages``.

    A rule (host, path, verdict) matches URLs on its host or any subdomain whose path starts with the rule's path.
    URLs and rules are joined on the first ``prefix_bytes`` of a digest, and the full digest verifies the match.
    The longest rule takes precedence, with ties broken by longer host, then by 'block'. If no rule matches,
    ``rule`` is null and the verdict is ``default``. URLs that no rule can distinguish are deduplicated before
    matching, and ``pages`` is shuffled only if the resulting verdicts are too large to broadcast.

    The host is the text between '://' and the path, with A-Z lowercased. A null URL, or one without '://',
    has an empty host and path. Rules without a host or a valid verdict are ignored, and a null rule path matches
    every path. Duplicate rows are preserved, and existing columns named like the four outputs are overwritten.
    """
    url_or_empty = F.coalesce(url, F.lit(""))
    parsed_df = pages.drop("rule", "verdict").withColumns(
        {
            "host": _ascii_lower(F.regexp_extract(url_or_empty, _URL_PARTS, 1)),
            "path": F.regexp_extract(url_or_empty, _URL_PARTS, 2),
        }
    )
    rules = _normalize_rules(rules)
    rule_sizes = rules.agg(
        F.collect_set(_count_host_labels("host")), F.collect_set(F.length("path"))
    ).first()
    join_key = get_unique_column_name(parsed_df, "stem")
    parsed_df = parsed_df.withColumn(join_key, _truncate_to_rule_scope(*rule_sizes))
    rule_name = F.concat("host", "path")
    precedence = F.struct(
        F.length(rule_name), F.length("host"), F.col("verdict"), rule_name.alias("rule")
    )
    hashed_rules_df = rules.select(
        *_hash_expression(rule_name, prefix_bytes, "rule_digest"),
        precedence.alias("precedence"),
    )
    best_matches_df = (
        _expand_url_expressions(
            parsed_df.select(f"{join_key}.*").distinct(), *rule_sizes
        )
        .select(
            "host",
            "path",
            *_hash_expression(F.col("expression"), prefix_bytes, "digest"),
        )
        .join(broadcast_if_small(hashed_rules_df.distinct()), "hash_prefix")
        .filter(F.col("digest") == F.col("rule_digest"))
        .groupBy("host", "path")
        .agg(F.max("precedence").alias("winner"))
        .select(
            F.struct("host", "path").alias(join_key), "winner.rule", "winner.verdict"
        )
    )
    joined_df = skew_aware_join(
        parsed_df, broadcast_if_small(best_matches_df), [join_key], "left"
    ).drop(join_key)
    return joined_df.withColumn("verdict", F.coalesce("verdict", F.lit(default)))
