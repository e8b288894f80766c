"""Land source files in the raw zone from a stream of requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storkline.jobs.landing import (
    LANDING_KEY,
    land_resolved,
    read_manifest,
    raw_zone,
    resolve_requests,
)
from storkline.storage.scratch import stage
from storkline.storage.table import Table
from storkline.streaming.running import start_foreach_batch


def request_log(spark: SparkSession, raw_path: str) -> Table:
    """Return the table of all received requests. `set_aside_for` holds the rejection reason, if any."""
    return Table(spark, f"{raw_path}/_requests", "request_month", ["batch_id"])


def start_landing(
    requests: DataFrame,
    sources: DataFrame,
    raw_path: str,
    checkpoint_path: str,
    every: str | None = None,
) -> StreamingQuery:
    """Land each file once per ingest date. The raw zone's manifest tracks state, so retries and replays are skipped."""
    request_table = request_log(requests.sparkSession, raw_path)
    raw_table = raw_zone(requests.sparkSession, raw_path)
    reject_reason = F.when(F.col("ingest_date").isNull(), "invalid_date").when(
        ~F.col("source_found"), "missing_source"
    )
    month = F.trunc(F.col("requested_at").cast("date"), "month")

    def land_batch(batch: DataFrame, batch_id: int) -> None:
        audit_columns = {
            "set_aside_for": reject_reason,
            "request_month": month,
            "batch_id": F.lit(batch_id),
        }
        resolved = stage(resolve_requests(batch, sources))
        request_table.publish(resolved.withColumns(audit_columns))
        land_resolved(resolved, sources, raw_path)

    return start_foreach_batch(
        requests, land_batch, [request_table, raw_table], checkpoint_path, every
    )


def read_landed_files(spark: SparkSession, raw_path: str) -> DataFrame:
    """Return each landed file with its source path, digest, and the count and earliest time of its valid requests."""
    request_stats = (
        request_log(spark, raw_path)
        .read()
        .filter(F.col("set_aside_for").isNull())
        .groupBy(*LANDING_KEY)
        .agg(
            F.count_distinct("request_id").alias("requests"),
            F.min("requested_at").alias("first_requested_at"),
        )
    )
    return request_stats.join(
        read_manifest(raw_zone(spark, raw_path)).select(
            *LANDING_KEY, "source_path", "sha256"
        ),
        LANDING_KEY,
    )
