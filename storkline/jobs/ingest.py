"""Source-to-silver ingestion: land, conform, validate and publish one named workbook per dataset and ingest date.

Each stage is idempotent and commits after writing its data, so an interrupted run can simply be restarted.
"""

import posixpath
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from storkline.contract import OK, Contract
from storkline.errors import ContractViolation, MissingInput
from storkline.functions.dates import resolve_ingest_date
from storkline.jobs.landing import (
    land_file,
    land_in_new_zone,
    land_resolved,
    read_raw_files,
    read_requested_files,
    resolve_requests,
)
from storkline.jobs.silver_files import (
    validate_files,
    publish_files,
    read_publish_log,
    sheet_table,
    stored_name,
    with_digest,
)
from storkline.register import BIRTHS, SHEET_NAME, SOURCE_NAME
from storkline.sources.files import file_name
from storkline.sources.sheets import read_workbooks
from storkline.storage.scratch import scratch_scope, stage
from storkline.storage.table import Table

_PARTITION_COLUMNS = ["dataset_id", "ingest_date"]


def _silver_table(spark: SparkSession, silver_path: str) -> Table:
    return sheet_table(spark, silver_path, "dataset_id")


@scratch_scope()
def _publish_sheets(
    blocks: DataFrame, silver_path: str, contract: Contract
) -> DataFrame:
    """Validate and publish one sheet per dataset and date, and return the validation results."""
    validated = validate_files(blocks, silver_path, contract)
    publish_files(validated, _silver_table(blocks.sparkSession, silver_path))
    return validated.verdicts


def _build_report(
    requested: DataFrame,
    manifest: DataFrame,
    verdicts: DataFrame,
    publish_log: DataFrame,
) -> DataFrame:
    """Summarize the three logs per requested dataset and date. Unioning them needs one shuffle and no joins."""
    combined = requested.withColumn("is_requested", F.lit(True))
    for log, columns in (
        (manifest, ["file_name"]),
        (verdicts, ["verdict"]),
        (publish_log, ["row_count", "column_count"]),
    ):
        combined = combined.unionByName(
            log.select(*_PARTITION_COLUMNS, *columns), allowMissingColumns=True
        )
    report = combined.groupBy(*_PARTITION_COLUMNS).agg(
        F.bool_or("is_requested").alias("is_requested"),
        F.count("file_name").alias("raw_files"),
        F.coalesce(F.max("verdict"), F.lit("missing_raw")).alias("status"),
        F.max("row_count").alias("row_count"),
        F.max("column_count").alias("column_count"),
    )
    return report.filter("is_requested").drop("is_requested")


def ingest(
    requests: DataFrame,
    sources: DataFrame,
    raw_path: str,
    silver_path: str,
    source_name: str = SOURCE_NAME,
    sheet_name: str = SHEET_NAME,
    contract: Contract = BIRTHS,
) -> DataFrame:
    """Land all requested files, then publish the one named `source_name` for each requested dataset and date.

    Returns one row per dataset and date with its `raw_files` count, its `status` ('missing_raw' or the validation
    verdict), and its current row and column counts in silver.
    """
    spark = requests.sparkSession
    resolved = stage(resolve_requests(requests, sources)).dropna(subset="ingest_date")
    requested = resolved.select(*_PARTITION_COLUMNS)
    if result := land_in_new_zone(resolved, sources, raw_path):
        # A first run lands only requested files, so their contents need not be joined back to the requests.
        files = result.files
        manifest = result.entries
        partition_filter = None
    else:
        manifest = land_resolved(resolved, sources, raw_path)
        partition_filter = requested.distinct()
        files = read_requested_files(partition_filter, raw_path)

    workbooks = with_digest(
        files.filter(F.col("file_name") == source_name).select(
            *_PARTITION_COLUMNS, "content"
        )
    )
    verdicts = _publish_sheets(
        read_workbooks(workbooks, sheet_name, partition_filter), silver_path, contract
    )
    return _build_report(
        requested,
        manifest,
        verdicts,
        read_publish_log(_silver_table(spark, silver_path)),
    )


def publish_landed(
    spark: SparkSession,
    raw_path: str,
    silver_path: str,
    ingest_date: date | str | None = None,
    source_name: str = SOURCE_NAME,
    dataset_id: int = 0,
    sheet_name: str = SHEET_NAME,
    contract: Contract = BIRTHS,
) -> Row:
    """Publish a dataset's raw workbook for an ingest date (default: today) and return its run profile.

    Raises if the workbook was not landed or fails validation, leaving existing output unchanged.
    """
    day = resolve_ingest_date(ingest_date)
    files = read_raw_files(spark, raw_path, day, dataset_id)
    source = with_digest(
        files.filter(file_name(F.col("source_path")) == source_name).select(
            *_PARTITION_COLUMNS, "content"
        )
    )
    if source.isEmpty():
        raise MissingInput(
            f"no raw file {source_name} of dataset {dataset_id} for {day} under {raw_path}"
        )
    profile = _publish_sheets(
        read_workbooks(source, sheet_name), silver_path, contract
    ).first()
    if profile.verdict != OK:
        raise ContractViolation(
            profile.verdict, f"{source_name} was not published: {profile.asDict()}"
        )
    return profile


def ingest_file(
    spark: SparkSession,
    source_path: str,
    raw_path: str,
    silver_path: str,
    ingest_date: date | str | None = None,
    dataset_id: int = 0,
    force: bool = False,
    sheet_name: str = SHEET_NAME,
    contract: Contract = BIRTHS,
) -> Row:
    """Land and publish one workbook, and return its run profile. Raises if it is missing or fails validation."""
    day = resolve_ingest_date(ingest_date)
    source_name = posixpath.basename(source_path)
    land_file(spark, source_path, raw_path, day, dataset_id, force)
    return publish_landed(
        spark, raw_path, silver_path, day, source_name, dataset_id, sheet_name, contract
    )


def read_published_sheet(
    spark: SparkSession,
    silver_path: str,
    ingest_date: date | str,
    dataset_id: int = 0,
    contract: Contract = BIRTHS,
) -> DataFrame:
    """Read a dataset's cleaned sheet for an ingest date, preserving the sheet's columns and row order."""
    silver = _silver_table(spark, silver_path)
    dates = [resolve_ingest_date(ingest_date)]
    entry = (
        read_publish_log(silver, dates)
        .filter(F.col("dataset_id") == dataset_id)
        .first()
    )
    if entry is None:
        raise MissingInput(
            f"dataset {dataset_id} has nothing published for {dates[0]} under {silver_path}"
        )
    df = (
        silver.read(dates).filter(F.col("_dataset_id") == dataset_id).orderBy("_row_no")
    )
    # An empty sheet writes no data file, so its columns may be missing from the table schema.
    columns = [
        df[name] if name in df.columns else F.lit("")
        for name in map(stored_name, entry.column_names)
    ]
    return df.select(*columns).toDF(*entry.column_names)
