"""Jobs that convert the three CSV exports to JSON Lines with explicit nulls. Each run overwrites its output."""

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hireloom.operators import conversion
from hireloom.runtime import CountedFrame, get_observed_metrics
from hireloom.schemas import (
    FLAT_RESUME_FIELDS,
    JOB_DESCRIPTION_FIELDS,
    MERGED_JOB_FIELDS,
)
from hireloom.sources.csv_exports import read_csv_export
from hireloom.sources.output import OutputTable

log = logging.getLogger(__name__)


def _write_json(records: DataFrame, path: str) -> CountedFrame:
    written = OutputTable(records.sparkSession, path, file_format="json").replace(
        records
    )
    log.info("Wrote %d records to %s.", written.rows, path)
    return written


def convert_resumes(cells: DataFrame, path: str) -> CountedFrame:
    """Write raw résumé rows as nested JSON records."""
    return _write_json(conversion.nest_resumes(cells), path)


def store_resumes(cells: DataFrame, path: str) -> DataFrame:
    """Convert raw rows and overwrite the Parquet résumé table, assigning each a ``candidate_id`` on write."""
    resumes = conversion.nest_resumes(cells).withColumn(
        "candidate_id", F.monotonically_increasing_id()
    )
    return OutputTable(cells.sparkSession, path).replace(resumes).frame


def convert_merged_jobs(cells: DataFrame, path: str) -> CountedFrame:
    """Write raw merged job rows as JSON, dropping the row index and replacing missing-value tokens with null."""
    return _write_json(conversion.clean_cells(cells), path)


def convert_job_descriptions(cells: DataFrame, path: str) -> CountedFrame:
    """Write raw job description rows as typed JSON records, and warn about malformed literals."""
    observation = Observation()
    written = _write_json(conversion.type_job_descriptions(cells, observation), path)
    for column, malformed_count in get_observed_metrics(observation).items():
        if malformed_count:
            log.warning(
                "%d cells of %s are malformed and were written as null.",
                malformed_count,
                column,
            )
    return written


class ExportSpec(NamedTuple):
    """The expected columns and conversion function for one type of CSV export."""

    fields: tuple[str, ...]
    convert: Callable[[DataFrame, str], CountedFrame]


EXPORTS = {
    "resumes_csv": ExportSpec(FLAT_RESUME_FIELDS, convert_resumes),
    "merged_csv": ExportSpec(MERGED_JOB_FIELDS, convert_merged_jobs),
    "descriptions_csv": ExportSpec(JOB_DESCRIPTION_FIELDS, convert_job_descriptions),
}


def convert_csv(
    spark: SparkSession, kind: str, source_path: str, path: str, numbered: bool = False
) -> CountedFrame:
    """Read a CSV export of any size from ``source_path``, normalize its header row and convert it to JSON.

    If ``numbered`` is true, each record keeps its ``row_no`` as a key for downstream jobs.
    """
    return EXPORTS[kind].convert(read_csv_export(spark, source_path, numbered), path)
