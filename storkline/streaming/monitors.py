"""Streaming data quality monitors for hourly contract violations and extract completeness."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storkline.contract import Contract, violates_any_rule
from storkline.operators.conform import conform
from storkline.register import BIRTHS
from storkline.storage.merge import merge
from storkline.storage.scratch import stage
from storkline.storage.table import Table
from storkline.streaming.running import start_foreach_batch


def start_contract_monitor(
    raw: DataFrame,
    table_path: str,
    checkpoint_path: str,
    every: str | None = None,
    contract: Contract = BIRTHS,
) -> StreamingQuery:
    """Maintain counts of rows, violations and incomplete rows per hospital and arrival hour.

    The query is stateless: each batch is aggregated independently and merged into the table exactly once.
    """
    rows = conform(raw, contract)
    contract.require(rows.columns)
    rules = contract.ranges_on(rows.columns)
    is_incomplete = F.array_contains(
        F.array(*[F.col(name).isNull() for name in contract.required]), True
    )
    metrics = {
        "row_count": F.count("*"),
        **{rule.violations: F.count_if(rule.broken()) for rule in rules},
        "incomplete_rows": F.count_if(is_incomplete),
    }
    table = Table(raw.sparkSession, table_path, key=["window_start", "hospital_id"])

    def merge_metrics(hourly_metrics: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in metrics]
        return hourly_metrics.groupBy("hospital_id", "window_start").agg(
            *sums, F.bool_or("alert").alias("alert")
        )

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        if table.notes().get("batch_id") == batch_id:
            return
        hourly_metrics = (
            batch.groupBy("hospital_id", F.window("received_at", "1 hour"))
            .agg(
                *[metric.alias(name) for name, metric in metrics.items()],
                F.bool_or(violates_any_rule(rules)).alias("alert")
            )
            .select(
                "hospital_id",
                F.col("window.start").alias("window_start"),
                *metrics,
                "alert"
            )
        )
        merge(table, hourly_metrics, merge_metrics, {"batch_id": batch_id})

    input_columns = dict.fromkeys(
        (
            "hospital_id",
            "received_at",
            *contract.required,
            *(rule.column for rule in rules),
        )
    )
    return start_foreach_batch(
        rows.select(*input_columns), count_batch, [table], checkpoint_path, every
    )


def _merge_pending_rows(entries: DataFrame, within_hours: int) -> DataFrame:
    """Add on-time pending rows to the count of their announced extract. Rows of unannounced extracts stay pending."""
    entries = stage(entries)
    announced = entries.filter("announced")
    pending = entries.filter("NOT announced")
    window_starts = announced.select(
        "extract_id", F.col("received_at").alias("opened_at")
    )
    deadline = F.col("opened_at") + F.make_dt_interval(hours=F.lit(within_hours))
    on_time_counts = (
        pending.join(window_starts, "extract_id")
        .filter(F.col("received_at").between(F.col("opened_at"), deadline))
        .groupBy("extract_id")
        .agg(F.sum("rows").alias("new_rows"), F.max("received_at").alias("newest"))
    )
    updated_counts = announced.join(on_time_counts, "extract_id", "left").withColumns(
        {
            "rows": F.col("rows") + F.coalesce("new_rows", F.lit(0)),
            "last_row_at": F.greatest("last_row_at", "newest"),
        }
    )
    return updated_counts.drop("new_rows", "newest").unionByName(
        pending.join(window_starts, "extract_id", "left_anti")
    )


def _ledger_status() -> Column:
    return (
        F.when(~F.col("announced"), "waiting")
        .when(F.col("declared_rows").isNull(), "undeclared")
        .when(F.col("rows") >= F.col("declared_rows"), "complete")
        .otherwise("incomplete")
    )


def start_completion_ledger(
    extracts: DataFrame,
    rows: DataFrame,
    table_path: str,
    checkpoint_path: str,
    every: str | None = None,
    within_hours: int = 24,
) -> StreamingQuery:
    """Count the rows received up to `within_hours` after their extract, regardless of which is processed first.

    A stream-stream join without a watermark would keep every row in state indefinitely. The ledger instead stores
    one count per extract and buffers rows only until their extract is announced.
    """
    events = extracts.select(
        "extract_id", "received_at", F.lit(True).alias("announced"), "declared_rows"
    )
    events = events.union(
        rows.select("extract_id", "received_at", F.lit(False), F.lit(None))
    )
    ledger = Table(extracts.sparkSession, table_path, key=["extract_id"])

    def merge_entries(entries: DataFrame) -> DataFrame:
        return _merge_pending_rows(entries, within_hours).withColumn(
            "status", _ledger_status()
        )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        if ledger.notes().get("batch_id") == batch_id:
            return
        entries = batch.groupBy(*batch.columns).agg(
            F.count_if(~F.col("announced")).alias("rows")
        )
        entries = entries.withColumn("last_row_at", F.lit(None).cast("timestamp_ntz"))
        merge(ledger, entries, merge_entries, {"batch_id": batch_id})

    return start_foreach_batch(events, upsert_batch, [ledger], checkpoint_path, every)


def extract_statuses(spark: SparkSession, table_path: str) -> DataFrame:
    """Return the on-time row count and status of each announced extract."""
    announced = Table.open(spark, table_path).read().filter("announced")
    return announced.select(
        "extract_id", F.col("rows").alias("rows_in_time"), "last_row_at", "status"
    )
