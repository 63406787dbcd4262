"""Jobs over deliveries of whole files. Missing and malformed files are reported and stop nothing."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from hireloom.operators import landed
from hireloom.plans.exports import EXPORTS
from hireloom.plans.ingest import load_hits
from hireloom.runtime import (
    CountedFrame,
    run_concurrently,
    materialize_with_metrics,
    get_observed_metrics,
)
from hireloom.schemas import LOADED_RESUME_SCHEMA
from hireloom.sources.output import OutputTable

log = logging.getLogger(__name__)

_FILE_COLUMNS = ["file_id", "file_name"]
# A file with more records than this is too much for the task that read it, and is shared out.
_RECORDS_PER_TASK = 20_000


def load_posting_files(files: DataFrame, table: OutputTable) -> CountedFrame:
    """Insert the unseen postings of JSON hand-off files, and return them with the place they came from."""
    with _warn_on_skipped_files(landed.parse_posting_files(files)) as parsed:
        return load_hits(
            landed.extract_posting_records(parsed), table, landed.RECORD_ORDER
        )


def load_resume_files(files: DataFrame, path: str) -> DataFrame:
    """Add the résumés of files that are not loaded yet to the résumé table, and return that table.

    A file is known by its name and content, so copying it again does not load it twice.
    A row gets its ``candidate_id`` as it is written, above all earlier ids, and keeps it for good.
    """
    table = OutputTable(files.sparkSession, path, LOADED_RESUME_SCHEMA)
    files = files.withColumn("file_digest", F.sha2("content", 256))
    identity = ["file_name", "file_digest"]
    next_id = 0
    if table.current_paths():
        next_id = (
            table.read().selectExpr("coalesce(max(candidate_id) + 1, 0)").first()[0]
        )
        files = files.join(
            table.read().select(*identity).distinct(), identity, "left_anti"
        )
    with _warn_on_skipped_files(landed.parse_resume_files(files)) as parsed:
        numbered = landed.explode_file_records(parsed).withColumn(
            "candidate_id", F.monotonically_increasing_id() + next_id
        )
        loaded = table.append(numbered.select(*LOADED_RESUME_SCHEMA.names))
    log.info("Loaded %d résumés.", loaded.rows)
    return table.read()


def convert_export_files(files: DataFrame, root: str) -> DataFrame:
    """Convert CSV files into one JSON folder per ``kind`` under ``root``, and account for every file."""
    with _warn_on_skipped_files(
        landed.parse_csv_files(files.filter(F.col("kind").isin(*EXPORTS)))
    ) as split:
        parsed, largest = materialize_with_metrics(
            split, records=F.expr("coalesce(max(array_size(records)), 0)")
        )

    def convert(kind: str) -> None:
        cells = landed.build_csv_table(
            parsed.filter(F.col("kind") == kind), EXPORTS[kind].fields
        )
        if largest["records"] > _RECORDS_PER_TASK:
            cells = cells.repartition(*landed.RECORD_ORDER)
        EXPORTS[kind].convert(cells, f"{root}/{kind}")

    run_concurrently(files.sparkSession, *(partial(convert, kind) for kind in EXPORTS))
    return parsed.selectExpr(
        *_FILE_COLUMNS,
        "kind",
        "IF(status = 'ok', 'converted', status) AS status",
        "bigint(coalesce(array_size(records), 0)) AS records_written",
    )


@contextmanager
def _warn_on_skipped_files(parsed: DataFrame) -> Iterator[DataFrame]:
    """Count the files that give nothing while the block's one action reads them, and warn afterwards."""
    observation = Observation()
    yield parsed.observe(
        observation,
        F.expr("count_if(status = 'missing') AS missing"),
        F.expr("count_if(status = 'malformed') AS malformed"),
        F.expr("min(IF(status = 'ok', NULL, file_name)) AS example"),
    )
    skipped = get_observed_metrics(observation)
    if skipped.get("example") is not None:
        log.warning(
            "Skipped %(missing)d missing and %(malformed)d malformed files, such as %(example)s.",
            skipped,
        )
