"""Silver job for a raw table with an `ingest_date` column.

Cleaning is a projection, so no shuffle is needed when the raw table is already clustered by date.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from storkline.contract import OK, Contract
from storkline.errors import MissingInput
from storkline.functions.dates import resolve_ingest_date
from storkline.operators.conform import (
    check_contract,
    conform,
    enforce_contract,
    filter_in_range,
    split_by_rules,
)
from storkline.register import BIRTHS, VERSION_ORDER
from storkline.sources.tables import read_rows
from storkline.storage.dated_folders import replace_dates
from storkline.storage.scratch import stage
from storkline.storage.table import FILE_BYTES, Table, is_clustered

logger = logging.getLogger(__name__)

_DELIVERY_COLUMNS = (*VERSION_ORDER, "extract_id", "received_at")


def _read_raw_rows(
    spark: SparkSession, raw_path: str, ingest_date: date | str | None
) -> DataFrame:
    if ingest_date is None:
        return read_rows(spark, raw_path)
    day = resolve_ingest_date(ingest_date)
    df = read_rows(spark, raw_path).filter(F.col("ingest_date") == day)
    if df.isEmpty():
        raise MissingInput(f"no raw rows for {day} under {raw_path}")
    return df


def _publish_dates(df: DataFrame, dates: DataFrame, silver_path: str) -> Table:
    """Overwrite the given ingest dates with `df` and log each date's run profile (row count and columns).

    Row counts are computed from the written data unless `dates` has a `row_count` column.
    """
    silver = Table(df.sparkSession, silver_path, "ingest_date")
    profile = {
        "column_count": F.lit(len(df.columns)),
        "column_names": F.lit(df.columns),
    }
    silver.publish(df, dates.withColumns(profile), clustered=is_clustered(df))
    return silver


def publish_extract(
    raw_df: DataFrame,
    silver_path: str,
    ingest_date: date | str | None = None,
    contract: Contract = BIRTHS,
) -> Row:
    """Publish a full extract under one ingest date (default: today) and return its run profile.

    Raises on the first contract violation, before anything is written.
    """
    day = resolve_ingest_date(ingest_date)
    df = enforce_contract(raw_df, contract).withColumn("ingest_date", F.lit(day))
    dates = raw_df.sparkSession.range(1, numPartitions=1).select(
        F.lit(day).alias("ingest_date")
    )
    return _publish_dates(df, dates, silver_path).log([day]).first()


def _validate_dates(
    raw_df: DataFrame, contract: Contract
) -> tuple[DataFrame, list[date]]:
    """Return the counts and verdict for each ingest date, and the list of valid dates."""
    verdicts = stage(check_contract(raw_df, contract, by=["ingest_date"]))
    date_verdicts = sorted(verdicts.select("ingest_date", "verdict").collect())
    if rejected := [
        f"{day} ({verdict})" for day, verdict in date_verdicts if verdict != OK
    ]:
        logger.warning("not published: %s", ", ".join(rejected))
    return verdicts, [day for day, verdict in date_verdicts if verdict == OK]


def backfill(
    spark: SparkSession,
    raw_path: str,
    silver_path: str,
    ingest_date: date | str | None = None,
    contract: Contract = BIRTHS,
) -> DataFrame:
    """Publish one or all ingest dates, rejecting any date with a row that violates the contract.

    A rejected date's partition is left unchanged. Returns the counts and verdict for each date.
    """
    raw_df = _read_raw_rows(spark, raw_path, ingest_date)
    verdicts, valid_dates = _validate_dates(raw_df, contract)
    is_valid_date = F.col("ingest_date").isin(valid_dates)
    dates = verdicts.filter(is_valid_date).select("ingest_date", "row_count")
    _publish_dates(conform(raw_df.filter(is_valid_date), contract), dates, silver_path)
    return verdicts


def publish_plain_parquet(
    raw_df: DataFrame, path: str, contract: Contract = BIRTHS
) -> DataFrame:
    """Like `backfill`, but write plain Parquet folders by date, so any reader sees only the current rows."""
    verdicts, valid_dates = _validate_dates(raw_df, contract)
    replace_dates(
        conform(raw_df.filter(F.col("ingest_date").isin(valid_dates)), contract),
        dict.fromkeys(valid_dates, ""),
        path,
    )
    return verdicts


def publish_with_quarantine(
    spark: SparkSession,
    raw_path: str,
    silver_path: str,
    quarantine_path: str,
    ingest_date: date | str | None = None,
    contract: Contract = BIRTHS,
) -> tuple[Table, Table]:
    """Publish valid rows for one or all ingest dates, and quarantine invalid rows with their rejection reasons.

    Each run overwrites its dates in both tables, so rerunning after fixing the raw data clears the
    quarantine. Returns the silver and quarantine tables.
    """
    raw_df = _read_raw_rows(spark, raw_path, ingest_date)
    valid_df, invalid_df = split_by_rules(raw_df, contract)
    dates = stage(raw_df.select("ingest_date").distinct())
    quarantine = Table(spark, quarantine_path, "ingest_date")
    quarantine.publish(invalid_df, dates)
    return _publish_dates(valid_df, dates, silver_path), quarantine


class BatchLoader:
    """Loads silver in micro-batches and compacts the resulting small files."""

    def __init__(
        self, spark: SparkSession, silver_path: str, contract: Contract = BIRTHS
    ):
        self.silver = Table(spark, silver_path, "ingest_date", ["_batch_id"])
        self._contract = contract

    def append(self, raw_df: DataFrame, batch_id: int) -> None:
        """Append the cleaned, in-range rows in a single commit. A replayed batch overwrites its own rows."""
        self.silver.publish(
            filter_in_range(raw_df, self._contract).withColumn(
                "_batch_id", F.lit(batch_id).cast("bigint")
            )
        )

    def compact(self, file_bytes: int = FILE_BYTES) -> DataFrame:
        """Compact each date to ceil(size / `file_bytes`) files; return its stored `files_before` and `files_after`.

        After the commit, superseded files written by this loader are deleted. Files from earlier loaders
        remain and are listed by `silver.unused_folders()`. An interrupted compaction is safe to rerun.
        """
        before = stage(
            self.silver.stored_files().select(
                "ingest_date", F.col("files").alias("files_before")
            )
        )
        self.silver.compact(file_bytes)
        self.silver.free_own_folders()
        after = self.silver.stored_files().select(
            "ingest_date", F.col("files").alias("files_after")
        )
        return before.join(after, "ingest_date", "left").fillna({"files_after": 0})


def publish_deduplicated(
    raw_df: DataFrame, table_path: str, contract: Contract = BIRTHS
) -> DataFrame:
    """Deduplicate the cleaned rows, ignoring delivery metadata, and publish the first occurrence of each.

    Output rows keep all their columns and gain `copies` and `last_ingest_date`. Rows are compared by
    value rather than by hash, and duplicates are aggregated map-side before the shuffle.
    """
    df = conform(raw_df, contract)
    data_columns = [name for name in df.columns if name not in _DELIVERY_COLUMNS]
    # The leading hash is only a sort optimisation: most comparisons short-circuit on it.
    groups = df.groupBy(F.xxhash64(*data_columns), *data_columns).agg(
        F.min(F.struct(*_DELIVERY_COLUMNS)).alias("first"),
        F.count("*").alias("copies"),
        F.max("ingest_date").alias("last_ingest_date"),
    )
    deduplicated_df = groups.select(
        "first.*", *data_columns, "copies", "last_ingest_date"
    )
    return Table(raw_df.sparkSession, table_path).publish(deduplicated_df)
