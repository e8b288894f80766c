"""Read source files into rows of `source_path`, `modified_at` and `content`.

Spark's built-in readers skip empty files and names that start with '_' or '.'. Hospitals may send either, so
files are listed and read directly on the executors.
"""

import posixpath
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from storkline.storage.dated_folders import MARKER
from storkline.storage.filesystem import Location, arrow_location

_FILE_SCHEMA = pa.schema(
    {
        "source_path": pa.string(),
        "modified_millis": pa.int64(),
        "uri": pa.string(),
        "name": pa.string(),
    }
)
# Commit markers and checksum files that Hadoop writes alongside data files.
_IGNORED_FILE_PATTERN = re.compile(rf"{MARKER}|\..+\.crc")


def file_name(source_path: Column) -> Column:
    """Return the basename of the path."""
    return F.substring_index(source_path, "/", -1)


def _with_modified_at(files: DataFrame) -> DataFrame:
    modified_at = (
        F.timestamp_millis("modified_millis").cast("timestamp_ntz").alias("modified_at")
    )
    return files.select("source_path", modified_at, "uri", "name")


def list_files(
    spark: SparkSession, folders: Sequence[str], recursive: bool = False
) -> DataFrame:
    """List the files in `folders` without reading them. `with_content` uses `uri` and `name` to locate each file."""

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, uri in zip(*batch.to_pydict().values()):
                fs, root = arrow_location(uri)
                files = []
                for entry in fs.get_file_info(FileSelector(root, recursive=recursive)):
                    if entry.is_file and not _IGNORED_FILE_PATTERN.fullmatch(
                        entry.base_name
                    ):
                        name = posixpath.relpath(entry.path, root)
                        files.append(
                            dict(
                                zip(
                                    _FILE_SCHEMA.names,
                                    (
                                        f"{path}/{name}",
                                        entry.mtime_ns // 10**6,
                                        uri,
                                        name,
                                    ),
                                )
                            )
                        )
                yield pa.RecordBatch.from_pylist(files, _FILE_SCHEMA)

    paths = [path.rstrip("/") for path in folders]
    uris = [Location(spark, path).uri() for path in folders]
    folders_df = spark.createDataFrame(pa.table({"path": paths, "uri": uris}))
    return _with_modified_at(
        folders_df.mapInArrow(list_partition, from_arrow_schema(_FILE_SCHEMA))
    )


def with_content(files: DataFrame) -> DataFrame:
    """Read the listed files in parallel into a `content` column. Each task holds one file in memory at a time."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (
            batch[index : index + 1] for batch in batches for index in range(len(batch))
        ):
            fs, root = arrow_location(file["uri"][0].as_py())
            with fs.open_input_file(
                posixpath.join(root, file["name"][0].as_py())
            ) as stream:
                yield file.append_column(
                    "content", pa.array([stream.read()], pa.binary())
                )

    schema = files.withColumn("content", F.lit(b"")).schema.toNullable()
    repartitioned_df = files.repartition(
        files.sparkSession.sparkContext.defaultParallelism, "source_path"
    )
    return repartitioned_df.mapInArrow(read_partition, schema).drop("uri", "name")


def read_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a single file, keeping `path` as its `source_path`. Return an empty DataFrame if there is no such file."""
    location, (folder, name) = Location(spark, path), posixpath.split(path)
    uri = Location(spark, folder or ".").uri()
    files = (
        [dict(zip(_FILE_SCHEMA.names, (path, location.modified_millis(), uri, name)))]
        if location.is_file()
        else []
    )
    return with_content(
        _with_modified_at(
            spark.createDataFrame(pa.Table.from_pylist(files, _FILE_SCHEMA))
        )
    )
