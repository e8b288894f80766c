"""Plain date-partitioned Parquet for readers that do not support commit logs.

    <path>/ingest_date=<day>/part-*.parquet, _SUCCESS    current rows only
    <path>.runs/<run>/new, replaced                      a run's staged output and the partitions it replaced

Each partition and its success marker are staged next to `path`, then renamed into place. Readers therefore see
either a complete partition or, between the two renames, no partition. This requires a file system with atomic
directory renames. Replaced partitions are retained.
"""

from collections.abc import Mapping
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storkline.storage.commits import COMMIT_ID
from storkline.storage.filesystem import Location
from storkline.storage.table import Table

MARKER = "_SUCCESS"


def folder_name(day: date) -> str:
    return f"ingest_date={day}"


def replace_dates(df: DataFrame, versions: Mapping[date, str], path: str) -> None:
    """Overwrite the date partitions in `versions` with `df`, recording each version in its success marker."""
    output_dir = Location(df.sparkSession, path)
    run_path = f"{path.rstrip('/')}.runs/{uuid4().hex}"
    df.hint("rebalance", "ingest_date").write.parquet(
        f"{run_path}/new", partitionBy="ingest_date"
    )
    staging_dir, backup_dir = (
        Location(df.sparkSession, f"{run_path}/{name}") for name in ("new", "replaced")
    )
    output_dir.make_folder()
    backup_dir.make_folder()
    for day, version in sorted(versions.items()):
        staged_partition = staging_dir.child(folder_name(day))
        target_partition = output_dir.child(folder_name(day))
        staged_partition.child(MARKER).create_text(version)
        if target_partition.exists():
            target_partition.rename(backup_dir.child(folder_name(day)))
        staged_partition.rename(target_partition)


def sync_dated_folders(table: Table, path: str) -> list[date]:
    """Sync missing or stale partitions from a table partitioned by ingest date, and return the dates written."""
    version_expr = F.array_join(F.sort_array(F.collect_set(COMMIT_ID)), "\n")
    output_dir = Location(table.spark, path)
    pending_versions = {}
    for day, version in table.log().groupBy("ingest_date").agg(version_expr).collect():
        marker = output_dir.child(folder_name(day)).child(MARKER)
        if not marker.exists() or marker.read_text() != version:
            pending_versions[day] = version
    if pending_versions:
        replace_dates(table.read(pending_versions), pending_versions, path)
    return sorted(pending_versions)


def committed_dates(spark: SparkSession, path: str, dates: list[date]) -> list[date]:
    """Return the subset of `dates` whose partitions under `path` have a success marker."""
    base_dir = Location(spark, path)
    return [
        day for day in dates if base_dir.child(f"{folder_name(day)}/{MARKER}").exists()
    ]
