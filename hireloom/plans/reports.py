"""Jobs that publish the daily résumé reports and the regional market report."""

import logging
from collections.abc import Callable
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.operators import market
from hireloom.operators.resume_stats import REPORTS, ReportSpec
from hireloom.plans.exports import store_resumes
from hireloom.runtime import run_concurrently, materialize_with_count
from hireloom.schemas import LONG, POSTING_SCHEMA, STRING, build_struct
from hireloom.sources.output import OutputTable

log = logging.getLogger(__name__)


class ReportStore:
    """Stores the five résumé reports, each in a table named after its title with underscores for spaces."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        schema = build_struct(category=STRING, count=LONG)
        self._tables = {
            report.title: OutputTable(
                spark, f"{root}/{report.title.replace(' ', '_')}", schema
            )
            for report in REPORTS
        }

    def publish(self, get_counts: Callable[[ReportSpec], DataFrame]) -> None:
        """Overwrite every report from its counts. Failures are raised together after the other reports finish."""
        results = run_concurrently(
            self._spark,
            *(partial(self._publish_one, report, get_counts) for report in REPORTS),
        )
        failures = [result for result in results if result is not None]
        if failures:
            raise ExceptionGroup(
                f"{len(failures)} of {len(REPORTS)} reports failed.", failures
            )

    def read(self) -> DataFrame:
        """Return the union of all published reports, with columns ``report``, ``category`` and ``count``."""
        report_dfs = [
            table.read().select(F.lit(title).alias("report"), "*")
            for title, table in self._tables.items()
        ]
        return reduce(DataFrame.unionByName, report_dfs)

    def _publish_one(
        self, report: ReportSpec, get_counts: Callable[[ReportSpec], DataFrame]
    ) -> Exception | None:
        table = self._tables[report.title]
        try:
            report_df, row_count = materialize_with_count(
                report.finish(get_counts(report))
            )
            if not row_count:
                log.warning("The report '%s' is empty and is skipped.", report.title)
            # Write an empty report only to clear a previously published version.
            if row_count or table.current_paths():
                table.replace(report_df)
        except Exception as error:
            log.exception("The report '%s' failed.", report.title)
            return error
        return None


def publish_resume_reports(resumes: DataFrame, root: str) -> DataFrame:
    """Publish all five daily reports and return their rows. Each report reads only the columns it needs."""
    store = ReportStore(resumes.sparkSession, root)
    store.publish(lambda report: report.count(resumes))
    return store.read()


def publish_reports_from_cells(
    cells: DataFrame, table_path: str, root: str
) -> DataFrame:
    """Convert raw rows into the résumé table, then publish the reports from that table."""
    return publish_resume_reports(store_resumes(cells, table_path), root)


def store_regional_postings(
    postings: DataFrame,
    path: str,
    name: str = market.REGION_NAME,
    code: str = market.REGION_CODE,
) -> DataFrame:
    """Overwrite the regional table with the region's postings, and return it."""
    stored = OutputTable(postings.sparkSession, path, POSTING_SCHEMA).replace(
        market.filter_by_region(postings, name, code)
    )
    log.info("Stored %d postings of %s.", stored.rows, name)
    return stored.frame


def build_regional_market_report(
    postings: DataFrame,
    path: str,
    as_of: datetime,
    name: str = market.REGION_NAME,
    code: str = market.REGION_CODE,
) -> DataFrame:
    """Store a region's postings, then compute all sections of its market report from the stored table."""
    return market.build_market_report(
        store_regional_postings(postings, path, name, code), as_of
    )
