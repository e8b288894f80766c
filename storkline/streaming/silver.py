"""Streaming jobs that conform incoming workbooks and rows into the silver layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storkline.contract import OK, Contract
from storkline.errors import MissingInput
from storkline.jobs.silver_files import (
    validate_files,
    publish_files,
    read_publish_log,
    sheet_table,
    validation_log,
    with_digest,
)
from storkline.operators.conform import split_by_rules
from storkline.register import BIRTHS, SHEET_NAME
from storkline.sources.files import list_files, with_content
from storkline.sources.sheets import read_workbooks
from storkline.storage.filesystem import Location
from storkline.storage.scratch import stage
from storkline.storage.table import Table
from storkline.streaming.running import start, start_foreach_batch

_VERSION_KEY = ["source_path", "modified_at"]


def _publish(
    workbooks: DataFrame, silver: Table, sheet_name: str, contract: Contract
) -> None:
    files = workbooks.select(
        *_VERSION_KEY, F.col("modified_at").cast("date").alias("ingest_date"), "content"
    )
    publish_files(
        validate_files(
            read_workbooks(with_digest(files), sheet_name), silver.path, contract
        ),
        silver,
    )


def start_workbooks(
    workbooks: DataFrame,
    silver_path: str,
    checkpoint_path: str,
    every: str | None = None,
    sheet_name: str = SHEET_NAME,
    contract: Contract = BIRTHS,
) -> StreamingQuery:
    """Validate and publish each incoming workbook, using its last-modified date as the ingest date.

    Each workbook is a unit of the silver table, so a replayed batch replaces the rows it wrote before.
    """
    spark = workbooks.sparkSession
    silver = sheet_table(spark, silver_path, "source_path")

    def publish_batch(batch: DataFrame, _: int) -> None:
        _publish(batch, silver, sheet_name, contract)

    return start_foreach_batch(
        workbooks,
        publish_batch,
        [silver, validation_log(spark, silver_path)],
        checkpoint_path,
        every,
    )


def watch_folder(
    spark: SparkSession,
    folder: str,
    silver_path: str,
    checkpoint_path: str,
    every: str | None = None,
    sheet_name: str = SHEET_NAME,
    contract: Contract = BIRTHS,
) -> StreamingQuery:
    """Poll a drop folder and process new or modified files as `start_workbooks` does, regardless of name or size.

    Spark's file source ignores some files, so the stream serves only as a polling trigger. Each batch lists the
    folder recursively and processes the files that have been neither published to silver nor rejected.
    """
    if not Location(spark, folder).exists():
        raise MissingInput(f"no drop folder at {folder}")
    silver = sheet_table(spark, silver_path, "source_path")
    validations = validation_log(spark, silver_path)

    def publish_new_files(*_) -> None:
        files = list_files(spark, [folder], recursive=True)
        if silver.exists():
            rejected = validations.current().filter(F.col("verdict") != OK)
            files = files.join(
                read_publish_log(silver), _VERSION_KEY, "left_anti"
            ).join(rejected, _VERSION_KEY, "left_anti")
        files = stage(files)
        if not files.isEmpty():
            _publish(with_content(files), silver, sheet_name, contract)

    trigger_stream = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return start_foreach_batch(
        trigger_stream, publish_new_files, [silver, validations], checkpoint_path, every
    )


def workbook_outcomes(spark: SparkSession, silver_path: str) -> DataFrame:
    """Return each workbook's validation result and the number of rows published to silver."""
    join_keys = ["source_path", "ingest_date"]
    publish_log = read_publish_log(Table.open(spark, silver_path))
    published_counts = publish_log.select(
        *join_keys, F.col("row_count").alias("published_rows")
    )
    validations = (
        validation_log(spark, silver_path).current().select(*join_keys, "verdict")
    )
    return validations.join(published_counts, join_keys, "left").fillna(
        {"published_rows": 0}
    )


def start_rows(
    raw: DataFrame,
    silver_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    every: str | None = None,
    contract: Contract = BIRTHS,
) -> list[StreamingQuery]:
    """Append valid rows to silver and quarantine invalid rows with their raw values and rejection reasons.

    Both outputs are plain Parquet tables written by Spark's file sink, whose metadata log makes each exactly-once.
    """
    valid_rows, invalid_rows = split_by_rules(raw, contract)
    outputs = {
        "silver": (valid_rows, silver_path),
        "quarantine": (invalid_rows, quarantine_path),
    }
    return [
        start(
            rows.writeStream.format("parquet")
            .partitionBy("ingest_date")
            .option("path", path),
            f"{checkpoint_path}/{name}",
            every,
        )
        for name, (rows, path) in outputs.items()
    ]
