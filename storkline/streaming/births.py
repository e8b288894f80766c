"""Streaming views of the birth register: the latest version of each certificate and provisional daily counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storkline.functions.dates import birth_date
from storkline.jobs.certificates import VERSION_COLUMNS
from storkline.operators.conform import filter_in_range
from storkline.operators.places import hospital_departments
from storkline.operators.versions import filter_certified, last_versions
from storkline.register import CERTIFICATE
from storkline.storage.merge import merge
from storkline.storage.scratch import stage
from storkline.storage.table import Table
from storkline.streaming.running import start_foreach_batch

_BIRTHS_PER_TASK = 500_000


def start_upsert(
    raw: DataFrame, table_path: str, checkpoint_path: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest version of each certificate. Version order resolves conflicts, so replays are idempotent."""
    table = Table(raw.sparkSession, table_path, key=[CERTIFICATE])

    def upsert_batch(batch: DataFrame, _: int) -> None:
        merge(table, batch, last_versions)

    versions = filter_certified(filter_in_range(raw)).select(*VERSION_COLUMNS)
    return start_foreach_batch(versions, upsert_batch, [table], checkpoint_path, every)


def _filter_unseen(births: DataFrame, seen_table: Table, batch_id: int) -> DataFrame:
    """Deduplicate `births` against all other batches. It is read several times, so it should be cheap to scan.

    The scan prunes birth years not in this batch and skips row groups outside the batch's certificate range.
    """
    if not seen_table.exists():
        return births
    years, min_cert, max_cert = births.agg(
        F.collect_set("birth_year"), F.min(CERTIFICATE), F.max(CERTIFICATE)
    ).first()
    candidates = seen_table.read(years).filter(
        F.col(CERTIFICATE).between(min_cert, max_cert) & (F.col("batch_id") != batch_id)
    )
    existing = stage(
        candidates.join(births.select(CERTIFICATE).distinct(), CERTIFICATE, "left_semi")
    )
    return births.join(
        existing,
        [births[name].eqNullSafe(existing[name]) for name in births.columns],
        "left_anti",
    )


def start_daily_counts(
    raw: DataFrame,
    hospitals: DataFrame,
    municipalities: DataFrame,
    table_path: str,
    checkpoint_path: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain distinct certificate counts per hospital department and birth date, with rolling 7-day totals.

    Counted certificates are appended to `<table>/_seen`, so each batch adds only new ones. They are range-partitioned
    into bounded sizes before writing; otherwise each of the few birth years would be sorted by a single task.
    """
    counts_table = Table(raw.sparkSession, table_path)
    seen_table = Table(
        raw.sparkSession, f"{table_path}/_seen", "birth_year", ["batch_id"]
    )
    departments = hospital_departments(hospitals, municipalities)
    group_keys = ["department", "birth_date"]
    window_7d = (
        Window.partitionBy("department")
        .orderBy(F.unix_date("birth_date"))
        .rangeBetween(-6, 0)
    )

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        if counts_table.notes().get("batch_id") == batch_id:
            return
        enriched = batch.dropna(subset="birth_date").join(
            departments, "hospital_id", "left"
        )
        births = stage(
            enriched.select(
                CERTIFICATE, *group_keys, F.year("birth_date").alias("birth_year")
            ).distinct()
        )
        num_tasks = births.count() // _BIRTHS_PER_TASK + 1
        unseen = _filter_unseen(births, seen_table, batch_id).repartitionByRange(
            num_tasks, "birth_year", CERTIFICATE, *group_keys
        )
        new_births = seen_table.publish(
            unseen.withColumn("batch_id", F.lit(batch_id)), clustered=True
        )
        partial_counts = new_births.select(*group_keys, F.lit(1).alias("births"))
        if counts_table.exists():
            partial_counts = partial_counts.union(
                counts_table.read().select(*group_keys, "births")
            )
        daily = partial_counts.groupBy(*group_keys).agg(F.sum("births").alias("births"))
        counts_table.publish(
            daily.withColumn("births_7_days", F.sum("births").over(window_7d)),
            notes={"batch_id": batch_id},
        )

    birth_date_col = birth_date(F.col("fecha_nacimiento")).alias("birth_date")
    birth_stream = filter_certified(filter_in_range(raw)).select(
        CERTIFICATE, "hospital_id", birth_date_col
    )
    return start_foreach_batch(
        birth_stream, count_batch, [seen_table], checkpoint_path, every
    )
