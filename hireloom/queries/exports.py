"""Queries that convert and inspect the CSV exports and résumé files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.operators import conversion, landed
from hireloom.plans import deliveries, exports
from hireloom.runtime import scratch_path, spread
from hireloom.sources.tables import read_landed_files, read_table


def convert_resumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw résumé rows to typed, nested records and read back the JSON output."""
    cells = spread(read_table(spark, data_dir, "resume_cells"))
    return exports.convert_resumes(cells, scratch_path(spark, "resumes")).frame


def convert_merged_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the row index and normalize nulls in the raw merged job rows, then read back the JSON output."""
    cells = read_table(spark, data_dir, "merged_job_cells")
    return exports.convert_merged_jobs(cells, scratch_path(spark, "merged-jobs")).frame


def convert_job_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw job description rows to typed records, with ``company_profile`` as an array of map entries."""
    cells = spread(read_table(spark, data_dir, "job_description_cells"))
    records = exports.convert_job_descriptions(
        cells, scratch_path(spark, "job-descriptions")
    ).frame
    return records.withColumn("company_profile", F.map_entries("company_profile"))


def convert_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all landed CSV files and return each file's status and record count."""
    files = spread(read_landed_files(spark, data_dir, *exports.EXPORTS))
    return deliveries.convert_export_files(files, scratch_path(spark, "exports")).drop(
        "file_name"
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per cell in the landed CSV files, with column names from each file's normalized header."""
    files = read_table(spark, data_dir, "landed_files").filter(
        F.col("kind").endswith("_csv")
    )
    return landed.explode_csv_cells(landed.parse_csv_files(spread(files)))


def literal_decode_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, decoded and malformed values per literal-valued column to measure data loss in conversion."""

    def audit_table(
        table: str, expected_literals: dict[str, tuple[str, ...]]
    ) -> DataFrame:
        counts = conversion.audit_literals(
            spread(read_table(spark, data_dir, table)), expected_literals
        )
        return counts.select(F.lit(table).alias("source_table"), "*")

    resume_counts = audit_table("resume_cells", conversion.RESUME_LITERALS)
    return resume_counts.union(
        audit_table("job_description_cells", conversion.JOB_DESCRIPTION_LITERALS)
    )


def resume_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the JSON paths and data types in the landed résumé files, without normalizing their keys."""
    return landed.infer_json_paths(
        spread(read_landed_files(spark, data_dir, "resumes_json"))
    )


def load_resume_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed résumé files and return the resulting typed table."""
    files = spread(read_landed_files(spark, data_dir, "resumes_json"))
    return deliveries.load_resume_files(files, scratch_path(spark, "resumes")).drop(
        "file_name", "file_digest"
    )
