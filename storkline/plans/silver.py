"""Queries that conform, validate and publish raw input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storkline.jobs import silver_files, silver_rows
from storkline.jobs.ingest import ingest
from storkline.operators.conform import conform
from storkline.operators.sheets import conform_sheets, repair_headers, sheet_verdicts
from storkline.register import CERTIFICATE, MEASURES, REGISTER_COLUMNS, TEXT_COLUMNS
from storkline.sources.sheets import read_csv_texts, read_workbooks
from storkline.sources.tables import read_table, table_path
from storkline.storage.scratch import scratch_folder
from storkline.storage.table import FILE_BYTES, Table


def _read_sheet_rows(spark: SparkSession, silver_path: str, *origin: str) -> DataFrame:
    """Read published sheet rows, selecting the `origin` lineage columns followed by the register columns."""
    rows = Table.open(spark, silver_path).read()
    return rows.select(
        *[F.col(name).alias(name.removeprefix("_")) for name in origin],
        *REGISTER_COLUMNS,
    )


def silver_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview all birth rows conformed to the silver schema, without validating or writing them."""
    return conform(read_table(spark, data_dir, "birth_rows"))


def silver_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each ingest date whose rows all satisfy the contract and return the published table."""
    silver_path = scratch_folder(spark)
    silver_rows.backfill(spark, table_path(data_dir, "birth_rows"), silver_path)
    return Table.open(spark, silver_path).read()


def silver_plain_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish rows received before noon, then all rows, as date-partitioned Parquet, and read it with a plain reader."""
    raw = read_table(spark, data_dir, "birth_rows")
    path = f"{scratch_folder(spark)}/silver"
    silver_rows.publish_plain_parquet(
        raw.filter(
            "received_at < CAST(ingest_date AS TIMESTAMP_NTZ) + INTERVAL 12 HOURS"
        ),
        path,
    )
    silver_rows.publish_plain_parquet(raw, path)
    published = spark.read.schema(conform(raw).schema).parquet(path)
    return published.select(
        "row_id", "ingest_date", CERTIFICATE, *REGISTER_COLUMNS, "peso_gramos"
    )


def silver_compaction(
    spark: SparkSession, data_dir: str, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Load silver in four six-hour batches, compact it, and return row statistics and file counts per ingest date."""
    raw = read_table(spark, data_dir, "birth_rows")
    loader = silver_rows.BatchLoader(spark, scratch_folder(spark))
    for batch_id in range(4):
        loader.append(
            raw.filter(F.floor(F.hour("received_at") / 6) == batch_id), batch_id
        )
    file_counts = loader.compact(file_bytes)
    partition_stats = (
        loader.silver.read()
        .groupBy("ingest_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(CERTIFICATE).alias("certificates"),
            sum(F.count(name) for name in (*TEXT_COLUMNS, *MEASURES)).alias(
                "filled_cells"
            ),
        )
    )
    return partition_stats.join(file_counts, "ingest_date")


def run_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill silver and return each published date's row count and columns from the commit log, without a scan."""
    silver_path = scratch_folder(spark)
    silver_rows.backfill(spark, table_path(data_dir, "birth_rows"), silver_path)
    return (
        Table.open(spark, silver_path)
        .log()
        .select("ingest_date", "row_count", "column_count", "column_names")
    )


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid rows, quarantine invalid ones, and return the union of both with each row's destination."""
    silver, quarantine = silver_rows.publish_with_quarantine(
        spark,
        table_path(data_dir, "birth_rows"),
        scratch_folder(spark),
        scratch_folder(spark),
    )
    no_violations = F.array().cast("array<string>")
    valid_rows = silver.read().withColumns(
        {"destination": F.lit("silver"), "broken_rules": no_violations}
    )
    invalid_rows = quarantine.read().withColumn("destination", F.lit("quarantine"))
    columns = [
        "row_id",
        "ingest_date",
        "destination",
        "broken_rules",
        *REGISTER_COLUMNS,
    ]
    return valid_rows.select(*columns).union(invalid_rows.select(*columns))


def drop_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish deduplicated rows and return each retained row with the size of its duplicate group."""
    rows = read_table(spark, data_dir, "birth_rows")
    deduplicated = silver_rows.publish_deduplicated(rows, scratch_folder(spark))
    return deduplicated.select(
        "row_id", "ingest_date", CERTIFICATE, "copies", "last_ingest_date"
    )


def silver_publish_workbooks(
    spark: SparkSession, data_dir: str, ingest_date: str = "2025-01-05"
) -> DataFrame:
    """Run the silver job on all workbooks as the raw files of one ingest date and return the published rows."""
    silver_path = scratch_folder(spark)
    silver_files.publish_workbooks(
        spark, table_path(data_dir, "workbooks"), silver_path, ingest_date
    )
    return _read_sheet_rows(spark, silver_path, "_source_path", "_row_no")


def silver_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each workbook's verdict, row count, columns and violations, without publishing."""
    workbooks = read_table(spark, data_dir, "workbooks").select(
        "source_path", "content"
    )
    return sheet_verdicts(conform_sheets(read_workbooks(workbooks))).drop("problem")


def workbook_sheet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw data cells of all readable workbooks."""
    return silver_files.unpack_workbooks(
        read_table(spark, data_dir, "workbooks"), scratch_folder(spark)
    )


def source_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and publish the requested workbooks, and return the status of each dataset and date."""
    requests = read_table(spark, data_dir, "run_requests")
    workbooks = read_table(spark, data_dir, "workbooks")
    return ingest(requests, workbooks, scratch_folder(spark), scratch_folder(spark))


def silver_publish_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver job on all CSV exports and return the published rows."""
    silver_path = scratch_folder(spark)
    silver_files.publish_csv(read_table(spark, data_dir, "csv_exports"), silver_path)
    return _read_sheet_rows(
        spark, silver_path, "_file_id", "_row_no", "_dataset_id", "ingest_date"
    )


def silver_passthrough_columns(
    spark: SparkSession, data_dir: str, ingest_date: str = "2025-01-05"
) -> DataFrame:
    """Publish workbooks and CSV exports together, then unpivot the non-null values of all non-register columns."""
    workbooks = read_table(spark, data_dir, "workbooks").withColumn(
        "ingest_date", F.lit(ingest_date).cast("date")
    )
    rows = silver_files.publish_sources(
        workbooks, read_table(spark, data_dir, "csv_exports"), scratch_folder(spark)
    )
    passthrough_cols = silver_files.sheet_columns(
        rows.drop(*REGISTER_COLUMNS, silver_files.stored_name(""))
    )
    cells = silver_files.unpivot_non_null_cells(
        rows, passthrough_cols, keep=["_source_kind", "_source", "_row_no"]
    )
    return cells.toDF("source_kind", "source", "row_no", "column_name", "value")


def silver_header_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair unambiguous header misspellings in each CSV export and return the repaired columns and resulting verdict."""
    exports = read_table(spark, data_dir, "csv_exports").select("file_id", "content")
    verdicts = sheet_verdicts(conform_sheets(repair_headers(read_csv_texts(exports))))
    return verdicts.select("file_id", "repaired_columns", "verdict", "row_count")


def silver_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply CSV exports as redeliveries and return the final state of each dataset and date."""
    return silver_files.republish(
        read_table(spark, data_dir, "csv_exports"), scratch_folder(spark)
    )


def silver_schema_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the CSV exports that pass validation into one table and return each column's coverage."""
    return silver_files.combine_columns(
        read_table(spark, data_dir, "csv_exports"), scratch_folder(spark)
    )
