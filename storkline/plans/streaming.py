"""Queries that run a streaming job until it has processed all available input, then return its output."""

from pyspark.sql import DataFrame, SparkSession

from storkline.operators.conform import conform
from storkline.register import BIRTHS, REGISTER_COLUMNS
from storkline.sources.tables import read_rows, read_table, stream_table, table_path
from storkline.storage.scratch import scratch_folder
from storkline.storage.table import Table
from storkline.streaming import births, landing, monitors, silver
from storkline.streaming.running import drain


def stream_raw_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land source files from a stream of requests and return one row per landed file."""
    requests = stream_table(spark, data_dir, "run_requests")
    workbooks = read_table(spark, data_dir, "workbooks")
    raw_path = scratch_folder(spark)
    drain(landing.start_landing(requests, workbooks, raw_path, scratch_folder(spark)))
    return landing.read_landed_files(spark, raw_path)


def stream_workbooks_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream workbooks to silver and report each one's verdict and published rows."""
    silver_path = scratch_folder(spark)
    drain(
        silver.start_workbooks(
            stream_table(spark, data_dir, "workbooks"),
            silver_path,
            scratch_folder(spark),
        )
    )
    return silver.workbook_outcomes(spark, silver_path)


def stream_silver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform streaming rows, quarantine those out of range, and return the silver table."""
    # An explicit schema would read a missing column as nulls, so also validate the files' actual schema.
    BIRTHS.require(read_rows(spark, table_path(data_dir, "birth_rows")).columns)
    rows = stream_table(spark, data_dir, "birth_rows")
    silver_path = scratch_folder(spark)
    drain(
        *silver.start_rows(
            rows, silver_path, scratch_folder(spark), scratch_folder(spark)
        )
    )
    published = spark.read.schema(conform(rows).schema).parquet(silver_path)
    return published.select("row_id", "hospital_id", "ingest_date", *REGISTER_COLUMNS)


def stream_contract_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor streaming rows and count contract violations and incomplete rows per hospital and hour."""
    rows = stream_table(spark, data_dir, "birth_rows")
    monitor_path = scratch_folder(spark)
    drain(monitors.start_contract_monitor(rows, monitor_path, scratch_folder(spark)))
    return Table.open(spark, monitor_path).read()


def stream_extract_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the stream of declared extracts to the stream of rows and report which were complete within a day."""
    extracts = stream_table(spark, data_dir, "extracts")
    rows = stream_table(spark, data_dir, "birth_rows")
    ledger_path = scratch_folder(spark)
    drain(
        monitors.start_completion_ledger(
            extracts, rows, ledger_path, scratch_folder(spark)
        )
    )
    return monitors.extract_statuses(spark, ledger_path)


def stream_births_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streaming corrections, which may arrive out of order, and return each certificate's latest version."""
    current_path = scratch_folder(spark)
    drain(
        births.start_upsert(
            stream_table(spark, data_dir, "birth_rows"),
            current_path,
            scratch_folder(spark),
        )
    )
    return Table.open(spark, current_path).read()


def stream_daily_births(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streaming certificates and return births per department and day, with seven-day totals."""
    counts_path = scratch_folder(spark)
    query = births.start_daily_counts(
        stream_table(spark, data_dir, "birth_rows"),
        read_table(spark, data_dir, "hospitals"),
        read_table(spark, data_dir, "municipalities"),
        counts_path,
        scratch_folder(spark),
    )
    drain(query)
    return Table.open(spark, counts_path).read()
