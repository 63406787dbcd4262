"""Convert the raw string cells of the three CSV exports to typed records.

Every conversion produces one record per input row, needs no shuffle and passes unknown columns through.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from hireloom.functions import literals
from hireloom.functions.csv_text import INDEX_COLUMN
from hireloom.functions.text import (
    decimal_number,
    missing_as_null,
    quote_identifier,
    to_sql_literals,
    whole_number,
)
from hireloom.schemas import (
    FLAT_RESUME_FIELDS,
    GROUP_FIELDS,
    LIST_VALUED_FIELDS,
    RESUME_SCHEMA,
    RESUME_GROUPS,
)

# The expected literal kinds for each literal-valued column.
RESUME_LITERALS = dict.fromkeys(("skills", *GROUP_FIELDS), ("list",))
JOB_DESCRIPTION_LITERALS = {
    "benefits": ("set", "list", "braces"),
    "company_profile": ("dict", "braces"),
}
_JOB_DESCRIPTION_NUMERIC_PARSERS = {
    "job_id": whole_number,
    "company_size": whole_number,
    "rating": decimal_number,
}


def clean_cells(cells: DataFrame, required_cols: Sequence[str] = ()) -> DataFrame:
    """Drop the exported row index, convert missing-value markers to null and add absent ``required_cols`` as null."""
    column_types = {name: dtype for name, dtype in cells.dtypes if name != INDEX_COLUMN}
    return cells.select(
        *(
            missing_as_null(name) if dtype == "string" else quote_identifier(name)
            for name, dtype in column_types.items()
        ),
        *(
            F.expr(f"string(NULL) AS {name}")
            for name in required_cols
            if name not in column_types
        ),
    )


def _zip_group_sql(group: str) -> str:
    """Build SQL that zips a group's parallel lists into structs, padding the shorter lists with nulls."""
    arrays_sql = ", ".join(
        f"coalesce({field}, array())" for field in RESUME_GROUPS[group]
    )
    return f"CAST(arrays_zip({arrays_sql}) AS {RESUME_SCHEMA[group].dataType.simpleString()}) AS {group}"


def nest_resumes(cells: DataFrame) -> DataFrame:
    """Convert flat resume rows to nested records, zipping 25 parallel lists into five arrays of structs."""
    decode_list = literals.list_decoder()
    decode_nested_list = literals.nested_list_decoder()
    decoded_df = clean_cells(cells, FLAT_RESUME_FIELDS).withColumns(
        {
            "skills": literals.skills_decoder()("skills"),
            "matched_score": decimal_number(F.col("matched_score")),
            **{
                field: (
                    decode_nested_list(field)
                    if field in LIST_VALUED_FIELDS
                    else decode_list(field)
                )
                for field in GROUP_FIELDS
            },
        }
    )
    passthrough_cols = [
        quote_identifier(name)
        for name in decoded_df.columns
        if name not in (*GROUP_FIELDS, *RESUME_SCHEMA.names)
    ]
    return decoded_df.selectExpr(
        *passthrough_cols,
        *(
            _zip_group_sql(name) if name in RESUME_GROUPS else name
            for name in RESUME_SCHEMA.names
        ),
    )


def type_job_descriptions(
    cells: DataFrame, malformed: Observation | None = None
) -> DataFrame:
    """Parse job description numbers to numeric types, benefits to an array and the company profile to a map.

    Invalid cells become null and their rows are kept. ``malformed`` records how many literals failed to parse.
    """
    decoded_df = clean_cells(
        cells, (*_JOB_DESCRIPTION_NUMERIC_PARSERS, *JOB_DESCRIPTION_LITERALS)
    ).withColumns(
        {
            "decoded_benefits": literals.set_decoder()("benefits"),
            "decoded_company_profile": literals.dict_decoder()("company_profile"),
        }
    )
    if malformed is not None:
        malformed_count_sql = "count_if({0} IS NOT NULL AND decoded_{0} IS NULL) AS {0}"
        decoded_df = decoded_df.observe(
            malformed,
            *(
                F.expr(malformed_count_sql.format(name))
                for name in JOB_DESCRIPTION_LITERALS
            ),
        )
    return decoded_df.withColumns(
        {
            **{
                name: parse(F.col(name))
                for name, parse in _JOB_DESCRIPTION_NUMERIC_PARSERS.items()
            },
            **{name: F.col(f"decoded_{name}") for name in JOB_DESCRIPTION_LITERALS},
        }
    ).drop("decoded_benefits", "decoded_company_profile")


def audit_literals(
    cells: DataFrame, expected_kinds: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count, per column, the cells that are missing, decode to one of ``expected_kinds``, or fail to do so."""
    detect_kind = literals.kind_decoder()
    kinds_df = clean_cells(cells.select(*expected_kinds)).withColumns(
        {name: detect_kind(name) for name in expected_kinds}
    )
    count_exprs = [
        f"""struct('{name}' AS column_name,
                   count_if({name} IS NULL) AS missing,
                   count_if({name} IN ({to_sql_literals(accepted)})) AS decoded,
                   count_if({name} NOT IN ({to_sql_literals(accepted)})) AS failed)"""
        for name, accepted in expected_kinds.items()
    ]
    return kinds_df.selectExpr(
        f"array({', '.join(count_exprs)}) AS tallies"
    ).selectExpr("inline(tallies)")
