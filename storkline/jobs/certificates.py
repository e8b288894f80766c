"""Maintain the register tables: the latest version of each certificate and its version history.

Rows can arrive weeks after their ingest date. Merges into both tables are idempotent, and the result does not
depend on how rows are batched or ordered.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storkline.operators.conform import conform, filter_in_range
from storkline.operators.skew import may_be_hot_key, top_n_per_key
from storkline.operators.versions import filter_certified
from storkline.register import CERTIFICATE, REGISTER_COLUMNS, VERSION_ORDER
from storkline.storage.merge import merge
from storkline.storage.scratch import scratch_scope, stage
from storkline.storage.table import Table, partition_values

VERSION_COLUMNS = (
    CERTIFICATE,
    "row_id",
    "hospital_id",
    "ingest_date",
    *REGISTER_COLUMNS,
)


def _get_certificate_versions(raw: DataFrame) -> DataFrame:
    return filter_certified(filter_in_range(raw)).select(*VERSION_COLUMNS)


def _reduce_hot_keys(
    rows: DataFrame, raw: DataFrame, reduce_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `reduce_fn` to rows whose certificate is a hot key in `raw`, so each certificate fits in one task.

    Hot key detection also counts out-of-range rows, which is harmless and reads only the certificate column.
    """
    is_hot_key = may_be_hot_key(filter_certified(conform(raw)), CERTIFICATE)
    return rows.filter(~is_hot_key).unionByName(reduce_fn(rows.filter(is_hot_key)))


def _count_row_ids(rows: DataFrame) -> DataFrame:
    """Count the rows for each ingest date and row ID, as `copies`.

    IDs are nearly all unique and far larger in memory than in shuffle files. Repartition explicitly to the input
    partition count, since adaptive query execution would coalesce them into too few tasks.
    """
    ids = rows.select(*VERSION_ORDER)
    num_partitions = max(ids.rdd.getNumPartitions(), 1)
    return (
        ids.repartition(num_partitions, *VERSION_ORDER)
        .groupBy(*VERSION_ORDER)
        .agg(F.count("*").alias("copies"))
    )


def _deduplicate_row_ids(rows: DataFrame, id_counts: DataFrame) -> DataFrame:
    """Deduplicate by ingest date and row ID, keeping the row with the lowest certificate.

    Only ingest dates with duplicates in `id_counts` are shuffled. Distinct dates are few enough to collect safely.
    """
    duplicate_dates = [
        day
        for (day,) in id_counts.filter("copies > 1")
        .select("ingest_date")
        .distinct()
        .collect()
    ]
    needs_dedup = F.coalesce(F.col("ingest_date").isin(duplicate_dates), F.lit(True))
    return rows.filter(~needs_dedup).unionByName(
        stage(top_n_per_key(rows.filter(needs_dedup), VERSION_ORDER, [CERTIFICATE]))
    )


def _init_version_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {"first_ingest_date": F.col("ingest_date"), "versions": F.lit(1)}
    )


def _merge_versions(rows: DataFrame) -> DataFrame:
    aggregated = rows.groupBy(CERTIFICATE).agg(
        F.max(F.struct(*VERSION_ORDER, "hospital_id", *REGISTER_COLUMNS)).alias("last"),
        F.min("first_ingest_date").alias("first_ingest_date"),
        F.sum("versions").alias("versions"),
    )
    return aggregated.select("*", "last.*").select(
        CERTIFICATE,
        "row_id",
        "hospital_id",
        "ingest_date",
        "first_ingest_date",
        "versions",
        *REGISTER_COLUMNS,
    )


@scratch_scope()
def upsert_certificates(raw: DataFrame, table_path: str) -> Table:
    """Upsert rows into the table of latest certificate versions. Nothing is written if there are no new rows.

    `<table>/_applied` tracks the rows applied by each merge to prevent double counting. Its entries take effect
    once the table commits their merge number; entries from an interrupted merge are overwritten by the next one.
    `raw` must be deterministic, like a file scan, because it is evaluated more than once.
    """
    table = Table(raw.sparkSession, table_path, key=[CERTIFICATE])
    applied = Table(
        raw.sparkSession, f"{table_path}/_applied", "ingest_date", ["merge_no"]
    )
    merge_no = table.notes().get("merges", 0) + 1
    new_rows = _get_certificate_versions(raw)
    if merge_no > 1:
        applied_ids = applied.read(partition_values(raw)).filter(
            F.col("merge_no") < merge_no
        )
        new_rows = stage(new_rows.join(applied_ids, list(VERSION_ORDER), "left_anti"))
        if new_rows.isEmpty():
            return table
    id_counts = stage(_count_row_ids(new_rows))

    batch_ids = id_counts.select(*VERSION_ORDER, F.lit(merge_no).alias("merge_no"))
    overwrite_units = None
    if applied.notes().get("merges") == merge_no:
        stale_entries = applied.log().filter(F.col("merge_no") == merge_no)
        overwrite_units = stage(
            batch_ids.select(*applied.unit)
            .union(stale_entries.select(*applied.unit))
            .distinct()
        )
    applied.publish(batch_ids, overwrite_units, {"merges": merge_no})
    updates = _reduce_hot_keys(
        _init_version_columns(_deduplicate_row_ids(new_rows, id_counts)),
        raw,
        _merge_versions,
    )
    # Repartition first: map-side aggregation of all certificates would sort every input split but remove few rows.
    merge(
        table,
        updates,
        lambda rows: _merge_versions(rows.repartition(CERTIFICATE)),
        {"merges": merge_no},
    )
    return table


def _get_latest_daily_states(states: DataFrame) -> DataFrame:
    return top_n_per_key(states, [CERTIFICATE, "valid_from"], [F.desc("row_id")])


def _build_version_history(states: DataFrame) -> DataFrame:
    """Build SCD Type 2 history from each certificate's latest state per day, starting a new version on each change.

    All windows reuse a single shuffle by certificate.
    """
    history_window = Window.partitionBy(CERTIFICATE).orderBy("valid_from")
    content = F.struct(*REGISTER_COLUMNS)
    opens_version = F.col("opens_version")
    valid_to = F.min(F.when(opens_version, F.col("valid_from"))).over(
        history_window.rowsBetween(1, Window.unboundedFollowing)
    )
    return (
        _get_latest_daily_states(states.repartition(CERTIFICATE))
        .withColumn(
            "opens_version", ~content.eqNullSafe(F.lag(content).over(history_window))
        )
        .select(
            CERTIFICATE,
            F.count_if(opens_version)
            .over(history_window)
            .cast("int")
            .alias("version_no"),
            "row_id",
            "valid_from",
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
            *REGISTER_COLUMNS,
            opens_version,
        )
    )


def extend_history(raw: DataFrame, table_path: str) -> Table:
    """Merge rows into the history table, closing superseded versions and adding new ones. Read it with `versions`.

    Unchanged states are also stored, because one becomes a new version if a late correction is dated before it.
    """
    table = Table(raw.sparkSession, table_path, key=[CERTIFICATE])
    states = _get_certificate_versions(raw).withColumnRenamed(
        "ingest_date", "valid_from"
    )
    merge(
        table,
        _reduce_hot_keys(states, raw, _get_latest_daily_states),
        _build_version_history,
    )
    return table


def versions(history: Table, as_of: date | None = None) -> DataFrame:
    """Return all versions of each certificate, or only the version valid on the `as_of` date."""
    rows = history.read().filter("opens_version").drop("opens_version")
    if as_of is None:
        return rows
    return rows.filter(
        (F.col("valid_from") <= as_of)
        & (F.col("is_current") | (F.col("valid_to") > as_of))
    )
