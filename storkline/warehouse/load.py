"""Load published rows into a warehouse. Each load overwrites its ingest date partitions, so reruns are idempotent."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storkline.errors import IntegrityError
from storkline.storage.scratch import stage
from storkline.storage.table import Table, partition_values

_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


def _reconcile_row_counts(
    publish_log: DataFrame, loaded_counts: DataFrame
) -> DataFrame:
    """Return the published and loaded row counts per date. Raise `IntegrityError` if they differ."""
    report = stage(
        publish_log.groupBy("ingest_date")
        .agg(F.sum("row_count").alias("published_rows"))
        .join(loaded_counts, "ingest_date", "left")
        .fillna({"loaded_rows": 0})
    )
    if mismatch := report.filter("published_rows != loaded_rows").first():
        raise IntegrityError(
            f"{mismatch.ingest_date}: loaded {mismatch.loaded_rows} of {mismatch.published_rows} rows"
        )
    return report


def load_catalog_table(
    source: Table,
    table_name: str,
    dates: list | None = None,
    location: str | None = None,
) -> DataFrame:
    """Overwrite a catalog table's partitions for the given ingest dates, or for all published dates by default.

    The table is created if it does not exist, as Parquet at `location` if given. New source columns are added
    to its schema, and columns missing from the source are filled with nulls. Returns row counts per date.
    """
    spark = source.spark
    rows = source.read(dates)
    publish_log = source.log(dates)
    if not spark.catalog.tableExists(table_name):
        options = {"partitionOverwriteMode": "dynamic"} | (
            {"path": location} if location else {}
        )
        rows.limit(0).write.partitionBy("ingest_date").options(**options).saveAsTable(
            table_name
        )

    if new_columns := rows.drop(*spark.table(table_name).columns).schema:
        spark.sql(f"ALTER TABLE {table_name} ADD COLUMNS ({new_columns.toDDL()})")
    rows = rows.to(spark.table(table_name).schema)
    with _temporary_conf(spark, _OVERWRITE_MODE, "dynamic"):
        rows.write.insertInto(table_name, overwrite=True)
    # Dynamic partition overwrite skips dates with no input rows, so truncate those partitions explicitly.
    totals = publish_log.groupBy("ingest_date").agg(F.sum("row_count").alias("rows"))
    for day in partition_values(totals.filter("rows = 0")):
        truncate_sql = f"INSERT OVERWRITE {table_name} PARTITION (ingest_date = DATE '{day}') SELECT * FROM {{no_rows}}"
        spark.sql(truncate_sql, no_rows=rows.drop("ingest_date").limit(0))

    loaded = spark.table(table_name).join(publish_log, "ingest_date", "left_semi")
    return _reconcile_row_counts(
        publish_log,
        loaded.groupBy("ingest_date").agg(F.count("*").alias("loaded_rows")),
    )


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)
