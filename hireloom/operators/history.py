"""Build the version history (SCD Type 2) of postings from search hits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.functions.text import to_sql_literals
from hireloom.operators.hits import VALID_ID_PREDICATE
from hireloom.operators.joins import skew_aware_join
from hireloom.operators.numbering import add_row_numbers
from hireloom.schemas import POSTING_FIELDS

# Location is excluded because it comes from the search query and is not an attribute of the posting.
VERSIONED_FIELDS = tuple(
    name for name in POSTING_FIELDS if name not in ("id", "location")
)


def posting_history(hits: DataFrame) -> DataFrame:
    """Return one row per posting and ``version``: a run of consecutive hits with identical versioned fields.

    A version is valid from its first hit until the next version's first hit, and lists its ``changed_fields``.
    The sort carries only hashes of the fields. Adjacent rows are matched by a self-join on row number rather
    than a window function, so a hot id is spread across many tasks.
    """
    valid_hits = hits.filter(VALID_ID_PREDICATE)
    field_hashes = F.array(
        *(F.xxhash64(name, F.isnull(name)) for name in VERSIONED_FIELDS)
    ).alias("marks")
    numbered_hits = add_row_numbers(
        valid_hits.select("id", "fetched_at", "hit_id", field_hashes),
        ["id", "fetched_at", "hit_id"],
        "place",
    )
    previous_hits = numbered_hits.frame.selectExpr(
        "place + 1 AS place", "id", "marks AS earlier"
    )
    changed_fields_sql = f"filter(array({to_sql_literals(VERSIONED_FIELDS)}), (name, i) -> marks[i] != earlier[i]) AS changed_fields"
    version_starts = (
        numbered_hits.frame.join(previous_hits, ["place", "id"], "left")
        .filter("marks IS DISTINCT FROM earlier")
        .selectExpr(
            "place", "id", "hit_id", "fetched_at AS valid_from", changed_fields_sql
        )
    )
    versions = add_row_numbers(version_starts, ["place"], "serial").frame
    next_versions = versions.selectExpr(
        "serial - 1 AS serial", "struct(id, place, valid_from) AS next"
    )
    first_versions = versions.filter("size(changed_fields) = 0").selectExpr(
        "id", "serial AS first_serial"
    )
    return (
        skew_aware_join(
            versions.join(next_versions, "serial", "left"), first_versions, ["id"]
        )
        .join(valid_hits.select("hit_id", *VERSIONED_FIELDS), "hit_id")
        .selectExpr(
            "id",
            "int(serial - first_serial + 1) AS version",
            *VERSIONED_FIELDS,
            "valid_from",
            "IF(next.id = id, next.valid_from, NULL) AS valid_to",
            f"coalesce(next.place, {numbered_hits.rows}) - place AS hits",
            "changed_fields",
        )
    )
