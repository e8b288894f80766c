"""Commit log of completed runs.

    <log>/entries/<commit id>/part-*.parquet    the entries of one run, such as the dates it published
    <log>/page-<n>/<commit id>.json             the commit marker, written last; runs without one are ignored

Markers are stored in numbered pages, and the last page is found by binary search. A commit therefore lists one
small directory regardless of history length, and a reader lists only the pages since the last compaction.
"""

import json
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storkline.errors import MissingInput
from storkline.storage.filesystem import Location

COMMIT_ID = "commit_id"
COMMITS_PER_PAGE = 32
_MARKER_SUFFIX = ".json"


def commit_number(commit_id: str) -> int:
    return int(commit_id.partition("-")[0] or 0)


def next_commit_id(head: dict | None) -> str:
    """Generate a commit ID that sorts after the ID of `head` and is unique across concurrent runs."""
    return f"{commit_number(head['id']) + 1 if head else 1:08d}-{uuid4().hex[:12]}"


@dataclass(frozen=True)
class CommitLog:
    """An append-only log. For each `key`, the entries from the latest commit containing that key are current."""

    spark: SparkSession
    path: str

    def commit_ids(self, since: str = "") -> list[str]:
        """Return the IDs of completed commits from `since` (inclusive), in the order they started."""
        log_dir = Location(self.spark, self.path)
        pages = range(commit_number(since) // COMMITS_PER_PAGE, _page_count(log_dir))
        return [
            commit_id
            for page in pages
            for commit_id in _list_page_commit_ids(log_dir, page)
            if commit_id >= since
        ]

    def head(self) -> dict | None:
        """Return the latest commit marker, or None if the log is empty."""
        log_dir = Location(self.spark, self.path)
        for page in reversed(range(_page_count(log_dir))):
            if commit_ids := _list_page_commit_ids(log_dir, page):
                return json.loads(_marker_file(log_dir, commit_ids[-1]).read_text())
        return None

    def exists(self) -> bool:
        return self.head() is not None

    def last_id(self) -> str:
        return self.marker()["id"]

    def new_id(self) -> str:
        return next_commit_id(self.head())

    def marker(self, commit_id: str | None = None) -> dict:
        """Read a commit's metadata from its marker, defaulting to the latest commit."""
        if commit_id:
            return json.loads(
                _marker_file(Location(self.spark, self.path), commit_id).read_text()
            )
        if head := self.head():
            return head
        raise MissingInput(f"nothing is committed in {self.path}")

    def mark(self, commit_id: str, metadata: dict) -> None:
        marker_json = json.dumps({"id": commit_id} | metadata, indent=1)
        _marker_file(Location(self.spark, self.path), commit_id).create_text(
            marker_json
        )

    def append(
        self,
        commit_id: str,
        df: DataFrame,
        key_cols: Sequence[str],
        metadata: dict | None = None,
        whole: bool = False,
    ) -> DataFrame:
        """Commit the entries in `df` and return them as stored.

        If `whole` is set, `df` must be a full snapshot of the current entries with their original commit IDs.
        Readers then skip all earlier commits.
        """
        if whole:
            read_from = commit_id
        else:
            read_from = (self.head() or {}).get("read_from", "")
            df = df.withColumns(
                {COMMIT_ID: F.lit(commit_id), "committed_at": F.current_timestamp()}
            )
        df.write.parquet(f"{self.path}/entries/{commit_id}")
        entry_metadata = {
            "key": list(key_cols),
            "entry_schema": df.schema.jsonValue(),
            "read_from": read_from,
        }
        self.mark(commit_id, entry_metadata | (metadata or {}))
        return self.spark.read.schema(df.schema).parquet(
            f"{self.path}/entries/{commit_id}"
        )

    def entries(self) -> DataFrame:
        """Return the log entries with an `is_current` flag."""
        head = self.marker()
        paths = [
            f"{self.path}/entries/{commit_id}"
            for commit_id in self.commit_ids(head["read_from"])
        ]
        entries_df = self.spark.read.schema(
            StructType.fromJson(head["entry_schema"])
        ).parquet(*paths)
        if len(paths) == 1:
            return entries_df.withColumn("is_current", F.lit(True))
        latest_commit_id = F.max(COMMIT_ID).over(Window.partitionBy(*head["key"]))
        return entries_df.withColumn("is_current", F.col(COMMIT_ID) == latest_commit_id)

    def current(self) -> DataFrame:
        return self.entries().filter("is_current").drop("is_current")

    def compact(self) -> None:
        """Compact the current entries into a single commit. Must not run concurrently with other appends."""
        head = self.marker()
        self.append(next_commit_id(head), self.current(), head["key"], whole=True)


def _page_count(log_dir: Location) -> int:
    """Count pages using exponential search. Assumes pages are numbered from 0 without gaps."""

    def is_missing(page: int) -> bool:
        return not log_dir.child(f"page-{page}").exists()

    low, high = 0, 0
    while not is_missing(high):
        low, high = high + 1, 2 * high + 1
    return bisect_left(range(high), True, lo=low, key=is_missing)


def _list_page_commit_ids(log_dir: Location, page: int) -> list[str]:
    names = log_dir.child(f"page-{page}").names()
    return [
        name.removesuffix(_MARKER_SUFFIX)
        for name in names
        if name.endswith(_MARKER_SUFFIX)
    ]


def _marker_file(log_dir: Location, commit_id: str) -> Location:
    return log_dir.child(
        f"page-{commit_number(commit_id) // COMMITS_PER_PAGE}/{commit_id}{_MARKER_SUFFIX}"
    )
