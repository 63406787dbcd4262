"""Incrementally updated resume reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.operators.resume_stats import compute_report_counts
from hireloom.plans.reports import ReportStore
from hireloom.runtime import materialize
from hireloom.streaming.batches import run_batches


def publish_reports(
    resumes: DataFrame, root: str, checkpoint: str, every: str | None = None
) -> DataFrame:
    """Publish the five reports after each micro-batch of resumes, and return their rows.

    The state holds one count per report and category, since any category could later enter the top five.
    """
    report_store = ReportStore(resumes.sparkSession, root)

    def publish_batch(batch_df: DataFrame) -> None:
        counts_df = materialize(batch_df)
        report_store.publish(
            lambda report: counts_df.filter(F.col("report") == report.title)
        )

    run_batches(
        compute_report_counts(resumes),
        publish_batch,
        checkpoint,
        output_mode="complete",
        every=every,
    )
    return report_store.read()
