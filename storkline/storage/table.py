"""Tables with atomic commits (write-audit-publish), so readers never see a partial write.

    <table>/commit_id=<id>/ingest_date=<day>/part-*.parquet    data files written by one run
    <table>/_commits/                                          log of the units each committed run replaced

A *unit* is the set of rows a run replaces atomically: an ingest date, one dataset within a date, or one landed file.
Readers get each unit from the latest commit that lists it. Files are never overwritten, so an interrupted run leaves
the table unchanged, and runs on different units can execute concurrently.
"""

from collections import defaultdict
from collections.abc import Callable, Collection, Hashable, Sequence
from dataclasses import dataclass, field
from itertools import accumulate
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storkline.storage.commits import (
    COMMIT_ID,
    CommitLog,
    commit_number,
    next_commit_id,
)
from storkline.storage.filesystem import Location

FILE_BYTES = 128 << 20
# Compaction rewrites a keyed table's base run only once the delta runs reach this fraction of its row count.
_REWRITE_THRESHOLD = 0.25


class WriteResult(NamedTuple):
    """The commit ID of a write and a DataFrame over the files it produced."""

    commit_id: str
    rows: DataFrame


class _PartitionFolder(NamedTuple):
    """A partition folder containing current rows. If `all_current` is false, it also contains superseded rows."""

    commit_id: str
    partition: Hashable
    path: str
    all_current: bool


@dataclass(frozen=True)
class Table:
    """A table backed by a commit log.

    `partition_by` is the partition column, which must be a non-null date or integer. `split_by` subdivides a
    partition into smaller units, which are sorted within shared files because a folder per dataset and day
    would create too many small files. If neither is set, a run replaces the whole table, unless it is an upsert
    on `key`: such a run contains only the changed keys, and readers get each key from the latest run that has it.
    """

    spark: SparkSession
    path: str
    partition_by: str | None = None
    split_by: Sequence[str] = ()
    file_format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    key: Sequence[str] = ()
    _own_runs: list[str] = field(
        default_factory=list, init=False, repr=False, compare=False
    )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Table":
        """Open an existing table using the layout recorded in its commit log."""
        return cls(spark, path, **cls(spark, path).commits.marker()["layout"])

    @property
    def unit(self) -> list[str]:
        return [self.partition_by, *self.split_by] if self.partition_by else []

    @property
    def commits(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.path}/_commits")

    def exists(self) -> bool:
        return self.commits.exists()

    def notes(self) -> dict:
        """Return the metadata the latest commit stored for the next run, such as the inputs processed so far."""
        return (self.commits.head() or {}).get("notes", {})

    def in_one_partition(self, units: DataFrame) -> bool:
        """Return whether the units share one partition, as in a daily run. If so, their rows are already `clustered`."""
        return len(units.select(self.partition_by).distinct().take(2)) < 2

    def write(self, rows: DataFrame, clustered: bool = False) -> WriteResult:
        """Write data files, which are not visible to readers until committed.

        Rows are first rebalanced by the partition column, splitting large partitions across tasks. Set
        `clustered` to skip this shuffle when each task already contains only a few partition values.
        """
        head = self.commits.head()
        if head and head["layout"] != self._layout():
            raise ValueError(f"{self.path} holds a table with another layout")
        if self.partition_by and not clustered:
            rows = rows.hint("rebalance", self.partition_by)
        if self.split_by or self.key:
            rows = rows.sortWithinPartitions(*self.unit, *self.key)
        commit_id = next_commit_id(head)
        folder = self._run_folder(commit_id)
        rows.write.options(**self.options).save(
            folder, self.file_format, partitionBy=self.partition_by
        )
        self._own_runs.append(folder)
        return WriteResult(commit_id, self._read_run(commit_id, rows.schema))

    def commit(
        self,
        write_result: WriteResult,
        log: DataFrame | None = None,
        notes: dict | None = None,
        upon: Sequence[str] = (),
    ) -> DataFrame | None:
        """Commit written files. `log` lists the units they replace, each with its `row_count`.

        Returns the stored log entries. A table without units returns None, and the runs in `upon` also remain current.
        """
        metadata = self._details(write_result, notes)
        if not self.unit:
            self.commits.mark(
                write_result.commit_id,
                metadata | {"runs": [*upon, write_result.commit_id]},
            )
            return None
        log = self._row_counts(write_result) if log is None else log
        return self.commits.append(write_result.commit_id, log, self.unit, metadata)

    def publish(
        self,
        rows: DataFrame,
        units: DataFrame | None = None,
        notes: dict | None = None,
        clustered: bool = False,
    ) -> DataFrame:
        """Write and commit `rows`, replacing the units they belong to, and return the stored rows.

        Pass `units` to list the units to replace explicitly, which allows emptying a unit. Its extra columns
        are stored in the commit log. If it includes `row_count`, the written rows are not counted again.
        """
        write_result = self.write(
            rows, clustered or (units is not None and self.in_one_partition(units))
        )
        if units is not None and "row_count" not in units.columns:
            units = units.join(
                self._row_counts(write_result), self.unit, "left"
            ).fillna({"row_count": 0})
        self.commit(write_result, units, notes)
        return write_result.rows

    def log(self, partitions: Collection | None = None) -> DataFrame:
        """Return the commit log entries for the current units, optionally filtered to `partitions`."""
        return self._within(self.commits.current(), partitions)

    def read(
        self, partitions: Collection | None = None, missing_ok: bool = False
    ) -> DataFrame:
        """Read the current snapshot, optionally filtered to `partitions`. Later commits do not affect the result.

        If `missing_ok` is set, committed folders that have since been deleted are skipped.
        """
        head = self.commits.marker()
        if not self.unit:
            return self.read_runs(head["runs"])
        latest_schema = StructType.fromJson(head["schema"])
        if (
            not missing_ok
            and commit_number(head["id"]) == 1
            and len(self.commits.commit_ids()) == 1
        ):
            return self._within(self._read_run(head["id"], latest_schema), partitions)

        folders = self._live_folders(partitions)
        if missing_ok:
            run_folders = {self._run_folder(folder.commit_id) for folder in folders}
            existing_paths = {
                path
                for run in run_folders
                for path in self._subfolders(run, self.partition_by)
            }
            folders = [folder for folder in folders if folder.path in existing_paths]
        rows = self._scan(
            [folder for folder in folders if folder.all_current], latest_schema
        )
        if partly_stale := [folder for folder in folders if not folder.all_current]:
            current = self._scan(partly_stale, latest_schema).join(
                self.log(partitions), [COMMIT_ID, *self.unit], "left_semi"
            )
            rows = rows.unionByName(current, allowMissingColumns=True)
        return rows.drop(COMMIT_ID)

    def read_runs(
        self,
        runs: Sequence[str],
        key_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Read each key's rows from the latest of `runs` that contains it. `key_filter` can limit the keys scanned."""
        schema = self._schema(runs[-1])
        key_columns = list(self.key)
        rows = key_filter(self._read_run(runs[0], schema))
        if delta_folders := [self._run_folder(run) for run in runs[1:]]:
            deltas = key_filter(
                self._reader(schema).option("basePath", self.path).load(delta_folders)
            )
            is_latest = F.col(COMMIT_ID) == F.max(COMMIT_ID).over(
                Window.partitionBy(*key_columns)
            )
            latest = (
                deltas.withColumn("_is_last", is_latest)
                .filter("_is_last")
                .drop("_is_last", COMMIT_ID)
            )
            rows = rows.join(deltas, key_columns, "left_anti").unionByName(latest)
        return rows.to(schema.toNullable())

    def compact(self, file_bytes: int = FILE_BYTES) -> None:
        """Compact each partition to at most `ceil(size / file_bytes)` files and merge the commit logs into one.

        Only partitions that exceed that file count, or that mix superseded and current rows, are rewritten.
        This keeps reads fast for tables with frequent commits. Do not run it concurrently with other writers.
        """
        if not self.unit:
            self._fold_runs()
            return
        head = self.commits.marker()
        file_counts = self._files_wanted(file_bytes)
        if not file_counts and head["read_from"] == head["id"]:
            return
        compacted = self.write(
            _repartition_by_file_count(
                self.read(file_counts), self.partition_by, file_counts
            ),
            clustered=True,
        )
        commit_id = F.when(
            F.col(self.partition_by).isin(list(file_counts)), compacted.commit_id
        ).otherwise(F.col(COMMIT_ID))
        metadata = self._details(compacted, head["notes"]) | {"file_bytes": file_bytes}
        self.commits.append(
            compacted.commit_id,
            self.log().withColumn(COMMIT_ID, commit_id),
            self.unit,
            metadata,
            whole=True,
        )

    def stored_files(self) -> DataFrame:
        """Return the data file count (`files`) and total size (`bytes`) per partition, including superseded files."""
        return self._file_totals([self.path])

    def unused_folders(self) -> list[str]:
        """List the data folders that the current snapshot does not reference, for a retention policy to delete.

        These are superseded partitions and orphaned output from interrupted runs. A run in progress is
        indistinguishable from an interrupted one, so call this only when there are no active writers.
        """
        return self._unused_in(self._subfolders(self.path, COMMIT_ID))

    def free_own_folders(self) -> None:
        """Delete unused folders written by this instance. Folders from other writers are never deleted.

        Call this only when there are no active writers and all readers that started before the latest commit are done.
        """
        for folder in self._unused_in(self._own_runs):
            Location(self.spark, folder).remove()

    def _unused_in(self, run_folders: list[str]) -> list[str]:
        if not self.unit:
            return sorted(
                set(run_folders)
                - set(map(self._run_folder, self.commits.marker()["runs"]))
            )
        live_paths = {folder.path for folder in self._live_folders(None)}
        return [
            path
            for run in run_folders
            for path in self._subfolders(run, self.partition_by)
            if path not in live_paths
        ]

    def _file_totals(self, folders: list[str]) -> DataFrame:
        """Compute the file count and total size per partition from the file listing, without opening any files."""
        partition_type = self._schema(self.commits.last_id())[
            self.partition_by
        ].dataType
        partition = (
            F.regexp_extract("path", "=([^/=]+)/[^/]+$", 1)
            .cast(partition_type)
            .alias(self.partition_by)
        )
        files = self.spark.read.load(folders, "binaryFile", recursiveFileLookup=True)
        return files.groupBy(partition).agg(
            F.count("*").alias("files"), F.sum("length").alias("bytes")
        )

    def _files_wanted(self, file_bytes: int) -> dict[Hashable, int]:
        """Return the target file count for each partition that needs rewriting.

        Data shrinks when compacted, so an already compacted partition is not re-evaluated against its new size.
        """
        folders = self._live_folders(None)
        markers = {
            commit_id: self.commits.marker(commit_id)
            for commit_id in {folder.commit_id for folder in folders}
        }
        partly_stale = {
            folder.partition for folder in folders if not folder.all_current
        }
        uncompacted = {
            folder.partition
            for folder in folders
            if markers[folder.commit_id].get("file_bytes", 0) < file_bytes
        }
        paths = [
            folder.path
            for folder in folders
            if folder.partition in partly_stale or folder.partition in uncompacted
        ]
        return {
            partition: ceil(size / file_bytes)
            for partition, file_count, size in (
                self._file_totals(paths).collect() if paths else []
            )
            if partition in partly_stale or file_count > ceil(size / file_bytes)
        }

    def _fold_runs(self) -> None:
        head = self.commits.marker()
        base_run, *delta_runs = head["runs"]
        if delta_runs:
            keep_base = (
                self.read_runs(delta_runs).count()
                < _REWRITE_THRESHOLD * self.read_runs([base_run]).count()
            )
            merged = self.read_runs(
                delta_runs if keep_base else head["runs"]
            ).repartitionByRange(*self.key)
            self.commit(
                self.write(merged),
                notes=head["notes"],
                upon=[base_run] if keep_base else [],
            )

    def _row_counts(self, write_result: WriteResult) -> DataFrame:
        return write_result.rows.groupBy(*self.unit).agg(
            F.count("*").alias("row_count")
        )

    def _live_folders(self, partitions: Collection | None) -> list[_PartitionFolder]:
        """List folders with current rows. Safe to collect, as any Spark scan lists the more numerous files in them."""
        folders = (
            self._within(self.commits.entries(), partitions)
            .filter("row_count > 0")
            .groupBy(COMMIT_ID, self.partition_by)
            .agg(F.bool_and("is_current"), F.bool_or("is_current").alias("live"))
            .filter("live")
        )
        return [
            _PartitionFolder(
                commit_id,
                value,
                f"{self._run_folder(commit_id)}/{self.partition_by}={value}",
                all_current,
            )
            for commit_id, value, all_current, _ in sorted(folders.collect())
        ]

    def _scan(
        self, folders: list[_PartitionFolder], latest_schema: StructType
    ) -> DataFrame:
        """Read the folders, including the commit ID column. Runs with different schemas are unioned by name."""
        schemas = {
            commit_id: self._schema(commit_id)
            for commit_id in {folder.commit_id for folder in folders}
        }
        paths_by_schema = defaultdict(list)
        for folder in folders:
            paths_by_schema[schemas[folder.commit_id]].append(folder.path)
        rows = (
            self.spark.createDataFrame([], latest_schema)
            .withColumn(COMMIT_ID, F.lit(""))
            .limit(0)
        )
        for schema in paths_by_schema:
            scan = (
                self._reader(schema)
                .option("basePath", self.path)
                .load(paths_by_schema[schema])
            )
            rows = rows.unionByName(scan, allowMissingColumns=True)
        return rows

    def _read_run(self, commit_id: str, schema: StructType) -> DataFrame:
        return (
            self._reader(schema)
            .load(self._run_folder(commit_id))
            .to(schema.toNullable())
        )

    def _reader(self, schema: StructType) -> DataFrameReader:
        return (
            self.spark.read.format(self.file_format)
            .options(**self.options)
            .schema(schema)
        )

    def _within(self, rows: DataFrame, partitions: Collection | None) -> DataFrame:
        return (
            rows
            if partitions is None
            else rows.filter(F.col(self.partition_by).isin(list(partitions)))
        )

    def _layout(self) -> dict:
        return {
            "partition_by": self.partition_by,
            "split_by": list(self.split_by),
            "file_format": self.file_format,
            "options": self.options,
            "key": list(self.key),
        }

    def _details(self, write_result: WriteResult, notes: dict | None) -> dict:
        return {
            "layout": self._layout(),
            "schema": write_result.rows.schema.jsonValue(),
            "notes": notes or {},
        }

    def _schema(self, commit_id: str) -> StructType:
        return StructType.fromJson(self.commits.marker(commit_id)["schema"])

    def _run_folder(self, commit_id: str) -> str:
        return f"{self.path}/{COMMIT_ID}={commit_id}"

    def _subfolders(self, folder: str, column: str) -> list[str]:
        return [
            f"{folder}/{name}"
            for name in Location(self.spark, folder).names()
            if name.startswith(f"{column}=")
        ]


def _repartition_by_file_count(
    rows: DataFrame, column: str, file_counts: dict[Hashable, int]
) -> DataFrame:
    """Repartition to one task per target file. The broadcast lookup has only one row per table partition."""
    if not file_counts:
        return rows
    schema = (
        StructType([rows.schema[column]])
        .add("_files", "integer")
        .add("_first", "integer")
    )
    task_ranges = list(
        zip(
            file_counts,
            file_counts.values(),
            accumulate(file_counts.values(), initial=0),
        )
    )
    hashable_columns = [
        rows[name] for name, dtype in rows.dtypes if "map<" not in dtype
    ]
    task_id = F.col("_first") + F.pmod(F.hash(*hashable_columns), "_files")
    joined = rows.join(
        F.broadcast(rows.sparkSession.createDataFrame(task_ranges, schema)), column
    )
    return joined.repartitionById(sum(file_counts.values()), task_id).select(
        *rows.columns
    )


def partition_values(rows: DataFrame, column: str = "ingest_date") -> list:
    """Collect the sorted, distinct, non-null partition values. Their count is bounded by date range, not data volume."""
    return sorted(
        value for (value,) in rows.select(column).distinct().dropna().collect()
    )


def task_row_counts(rows: DataFrame, column: str = "ingest_date") -> DataFrame:
    """Return the `row_count` for each combination of `task` (Spark partition ID) and partition value."""
    return rows.groupBy(F.spark_partition_id().alias("task"), column).agg(
        F.count("*").alias("row_count")
    )


def is_clustered(
    rows: DataFrame, column: str = "ingest_date", shares: DataFrame | None = None
) -> bool:
    """Return whether writing without a shuffle would produce at most about 2 * (tasks + partitions) files.

    Pass the materialized result of `task_row_counts` as `shares` to avoid scanning `rows`.
    """
    row_counts = task_row_counts(rows, column) if shares is None else shares
    return row_counts.agg(
        F.count("*")
        <= 2 * (F.approx_count_distinct("task") + F.approx_count_distinct(column))
    ).first()[0]
