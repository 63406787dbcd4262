"""Line-level deduplication: remove boilerplate lines that appear on too large a fraction of a site's pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.operators.joins import skew_aware_join, get_unique_column_name
from hireloom.runtime import broadcast_if_small, materialize


def _split_lines() -> Column:
    return F.split("text", "\n")


def _line_hash(line: Column) -> Column:
    """Hash a line, ignoring leading and trailing whitespace. Return null for a blank line."""
    trimmed = F.btrim(line, F.lit(" \t\r"))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def _find_boilerplate_lines(
    pages_df: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return the (site, line) pairs above ``max_ratio``. Both counts aggregate map-side, so skewed sites stay cheap."""
    site_counts_df = pages_df.groupBy("site").agg(F.count("*").alias("site_pages"))
    line_counts_df = (
        pages_df.select("site", F.explode(F.array_distinct("lines")).alias("line"))
        .filter(F.col("line").isNotNull())
        .groupBy("site", "line")
        .agg(F.count("*").alias("line_pages"))
        .filter(F.col("line_pages") >= min_pages)
    )
    ratio = F.col("line_pages") / F.col("site_pages")
    return (
        skew_aware_join(line_counts_df, site_counts_df, ["site"])
        .filter(ratio > max_ratio)
        .select("site", "line")
    )


def drop_site_boilerplate(
    docs_df: DataFrame,
    host_column: str = "source",
    max_ratio: float = 0.02,
    min_pages: int = 3,
    count_column: str = "dropped_lines",
    count_copies: bool = True,
) -> DataFrame:
    """Remove lines from ``text`` that appear on more than ``max_ratio`` of the pages from the same host.

    A line must also appear on at least ``min_pages`` pages; otherwise every line of a small site would be boilerplate.
    Lines are split on LF, compared after trimming whitespace, and counted once per page. Blank lines are kept.
    Counting shuffles only hashes, and texts are joined by page rather than host, so a hot host causes no task skew.
    If ``count_copies`` is false, pages of a site with identical lines are counted once. A heavily duplicated page
    then keeps its text and is left to document-level deduplication.

    All rows and other columns are preserved. The number of removed lines is written to ``count_column``, overwriting
    any existing column of that name. Null text stays null, a page containing only boilerplate becomes empty, null
    hosts are treated as one site, and duplicate rows count as ordinary copies.
    """
    page_col, dropped_col, lines_col = (
        get_unique_column_name(docs_df, name) for name in ("page", "dropped", "lines")
    )
    page_key = F.struct("doc_id", F.xxhash64(host_column, "text").alias("content"))
    pages_df = materialize(
        docs_df.select(
            page_key.alias(page_col),
            F.xxhash64(host_column).alias("site"),
            F.transform(_split_lines(), _line_hash).alias("lines"),
        )
    )
    pages_to_count_df = (
        pages_df if count_copies else pages_df.select("site", "lines").distinct()
    )
    dropped_positions_df = (
        pages_df.select(
            page_col, "site", F.posexplode("lines").alias("position", "line")
        )
        .join(
            broadcast_if_small(
                _find_boilerplate_lines(pages_to_count_df, max_ratio, min_pages)
            ),
            ["site", "line"],
            "left_semi",
        )
        .groupBy(page_col)
        .agg(F.collect_set("position").alias(dropped_col))
    )
    kept_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), dropped_col
    )
    cleaned_text = F.array_join(
        F.transform(kept_positions, lambda position: F.get(lines_col, position)), "\n"
    )
    has_boilerplate = F.col(dropped_col).isNotNull()
    return (
        docs_df.withColumn(page_col, page_key)
        .join(broadcast_if_small(dropped_positions_df), page_col, "left")
        .withColumn(lines_col, F.when(has_boilerplate, _split_lines()))
        .withColumns(
            {
                "text": F.when(has_boilerplate, cleaned_text).otherwise(F.col("text")),
                count_column: F.when(has_boilerplate, F.size(dropped_col)).otherwise(0),
            }
        )
        .drop(page_col, dropped_col, lines_col)
    )
