"""Queries that land source data in the raw zone."""

from pyspark.sql import DataFrame, SparkSession

from storkline.jobs.landing import land, land_rows, plan_resume, resume_landing
from storkline.quality.zones import verify_raw_zone
from storkline.sources.tables import read_table
from storkline.storage.scratch import scratch_folder


def raw_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each requested workbook once in an empty raw zone and return the outcome of each request."""
    requests = read_table(spark, data_dir, "run_requests")
    workbooks = read_table(spark, data_dir, "workbooks")
    return land(requests, workbooks, scratch_folder(spark))


def pending_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that still need landing because their file is uncommitted or missing."""
    return plan_resume(
        read_table(spark, data_dir, "run_requests"),
        read_table(spark, data_dir, "workbooks"),
        read_table(spark, data_dir, "zone_entries"),
    )


def raw_landing_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume interrupted runs and return one row per landing with the state found and the action taken."""
    return resume_landing(
        read_table(spark, data_dir, "run_requests"),
        read_table(spark, data_dir, "workbooks"),
        read_table(spark, data_dir, "zone_entries"),
        scratch_folder(spark),
    )


def raw_zone_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each requested workbook, recompute checksums from the stored bytes and return each raw file's state."""
    raw_path = scratch_folder(spark)
    land(
        read_table(spark, data_dir, "run_requests"),
        read_table(spark, data_dir, "workbooks"),
        raw_path,
    )
    return verify_raw_zone(spark, raw_path)


def raw_rows_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each extract's rows unchanged, partitioned by ingest date, and return one row per committed extract."""
    raw_table = land_rows(
        read_table(spark, data_dir, "birth_rows"), scratch_folder(spark), "extract_id"
    )
    return raw_table.log().select("ingest_date", "extract_id", "row_count")
