"""List zones that store files in date-partitioned folders, each committed with a marker file."""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from storkline.functions.dates import parse_iso_date
from storkline.sources.tables import SCHEMAS
from storkline.storage.dated_folders import MARKER

FOLDER_KEY = ["dataset_id", "layer", "folder"]


def _folder_entries(zone: dict) -> Iterator[list[dict]]:
    fs, root = FileSystem.from_uri(zone["uri"])
    for folder in fs.get_file_info(FileSelector(root, allow_not_found=True)):
        if folder.is_file:
            continue
        folder_entry = zone | {"folder": folder.base_name, "modified_at": folder.mtime}
        yield [folder_entry] + [
            folder_entry
            | {
                "entry_name": entry.base_name,
                "size_bytes": entry.size,
                "modified_at": entry.mtime,
            }
            for entry in fs.get_file_info(FileSelector(folder.path))
            if entry.is_file
        ]


def list_zones(zones: DataFrame) -> DataFrame:
    """List the entries of each zone, given as a row of `dataset_id`, `layer` and `uri`. Timestamps are in UTC.

    Spark's built-in listing omits markers and empty folders, so zones are listed directly on the executors.
    """
    schema = StructType.fromDDL(SCHEMAS["zone_entries"])

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for zone in batch.to_pylist():
                for entries in _folder_entries(zone):
                    yield pa.RecordBatch.from_pylist(entries, to_arrow_schema(schema))

    return zones.mapInArrow(list_partition, schema)


def folder_date(folder: Column) -> Column:
    """The day of a folder named exactly `ingest_date=yyyy-MM-dd`, else null."""
    return parse_iso_date(F.regexp_extract(folder, r"(?s)\Aingest_date=(.*)", 1))


def latest_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate entries, keeping the most recently modified and breaking ties by largest size."""
    latest = F.max(F.struct("modified_at", "size_bytes")).alias("latest")
    return (
        entries.groupBy(*FOLDER_KEY, "entry_name")
        .agg(latest)
        .select(*FOLDER_KEY, "entry_name", "latest.*")
    )


def raw_listing(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the files in the dated raw folders and the (dataset, ingest date) pairs that have a commit marker."""
    raw_entries = entries.where(F.col("layer") == "raw")
    ingest_date = folder_date(F.col("folder")).alias("ingest_date")
    files = latest_entries(raw_entries).select(
        "dataset_id",
        ingest_date,
        F.col("entry_name").alias("file_name"),
        "size_bytes",
        "modified_at",
    )
    committed_folders = (
        raw_entries.where(F.col("entry_name") == MARKER)
        .select("dataset_id", ingest_date)
        .distinct()
    )
    return files, committed_folders
