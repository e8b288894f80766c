"""Land source files unchanged in the raw zone, once per dataset, ingest date and file name.

Files are packed into Parquet, one row per file with its content, name and modification time, partitioned by
ingest date and sorted by dataset. The commit log is the manifest that later runs use to skip landed files.

A zone may also contain loose (unpacked) files in `ingest_date=<day>` folders. With a `_SUCCESS` marker, they count
as landed for any requesting dataset until a packed file of the same name supersedes them. Otherwise they are ignored.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storkline.errors import MissingInput
from storkline.functions.dates import resolve_ingest_date, run_date
from storkline.operators.skew import (
    COPIES_PER_TASK,
    join_bulky,
    join_summary,
    top_n_per_key,
)
from storkline.sources.files import file_name, list_files, read_file, with_content
from storkline.sources.listing import folder_date, raw_listing
from storkline.storage.dated_folders import folder_name, committed_dates
from storkline.storage.filesystem import Location
from storkline.storage.scratch import scratch_scope, stage
from storkline.storage.table import Table, is_clustered, partition_values

LANDING_KEY = ["dataset_id", "ingest_date", "file_name"]
REQUEST_ORDER = ["requested_at", "request_id"]

# Up to this batch size, the path filter is pushed down to the scan to avoid reading other sources' contents.
_SMALL_BATCH_LANDINGS = 100
_RAW_FILE_SCHEMA = """
    source_path string, requested_at timestamp_ntz, request_id bigint, dataset_id bigint, ingest_date date,
    file_name string, modified_at timestamp_ntz, content binary"""


class LandingResult(NamedTuple):
    """The result of a landing run: the stored `files` and their manifest `entries`."""

    files: DataFrame
    entries: DataFrame


def raw_zone(spark: SparkSession, raw_path: str) -> Table:
    """Return the table of landed files, in which each file is a separate commit unit."""
    return Table(
        spark,
        raw_path,
        partition_by="ingest_date",
        split_by=["dataset_id", "file_name"],
    )


def resolve_requests(requests: DataFrame, sources: DataFrame) -> DataFrame:
    """Deduplicate requests and add `ingest_date` (null if invalid), `file_name` and `source_found`."""
    available = sources.select("source_path", F.lit(True).alias("source_found"))
    return (
        requests.select(
            *REQUEST_ORDER,
            "dataset_id",
            run_date(F.col("ingest_date_text"), F.col("requested_at")).alias(
                "ingest_date"
            ),
            "source_path",
        )
        .distinct()
        .withColumn("file_name", file_name(F.col("source_path")))
        .join(available, "source_path", "left")
        .fillna({"source_found": False})
    )


def filter_valid_requests(resolved: DataFrame) -> DataFrame:
    """Return the requests that have a valid ingest date and an existing source."""
    return resolved.filter(
        F.col("ingest_date").isNotNull() & F.col("source_found")
    ).drop("source_found")


def get_pending_landings(
    resolved: DataFrame, landed: DataFrame | None = None
) -> DataFrame:
    """Return the earliest valid request for each landing key that is not already in `landed`."""
    earliest = top_n_per_key(
        filter_valid_requests(resolved), LANDING_KEY, REQUEST_ORDER
    )
    return (
        earliest if landed is None else earliest.join(landed, LANDING_KEY, "left_anti")
    )


def read_landed_files(zone: Table, dates: list[date] | None = None) -> DataFrame:
    """Read the committed files that still exist, optionally limited to the given ingest dates."""
    return (
        zone.read(dates, missing_ok=True)
        if zone.exists()
        else _empty_files_df(zone.spark)
    )


def _read_loose_files(
    spark: SparkSession, raw_path: str, dates: list[date]
) -> DataFrame:
    """Read loose files for the given dates from folders with a `_SUCCESS` marker. They have no `dataset_id`."""
    folders = [
        f"{raw_path}/{folder_name(day)}"
        for day in committed_dates(spark, raw_path, dates)
    ]
    if not folders:
        return _empty_files_df(spark).drop("dataset_id")
    path = F.col("source_path")
    path_cols = {
        "ingest_date": folder_date(F.split_part(path, F.lit("/"), F.lit(-2))),
        "file_name": file_name(path),
    }
    return with_content(list_files(spark, folders)).withColumns(path_cols)


def read_requested_files(requested: DataFrame, raw_path: str) -> DataFrame:
    """Read packed files for the requested dates, plus loose files for each `dataset_id` requesting their date."""
    spark = requested.sparkSession
    dates = partition_values(requested)
    packed = read_landed_files(raw_zone(spark, raw_path), dates)
    loose = _read_loose_files(spark, raw_path, dates).join(requested, "ingest_date")
    return packed.unionByName(
        loose.join(packed, LANDING_KEY, "left_anti"), allowMissingColumns=True
    )


def read_raw_files(
    spark: SparkSession, raw_path: str, ingest_date: date, dataset_id: int | None = None
) -> DataFrame:
    """Read the raw files for an ingest date, optionally for one dataset. Raises if the date was never committed.

    `raw_path` is a raw zone, or a `.parquet` table of source files that all belong to this date and dataset.
    If `dataset_id` is omitted, files without a dataset are assigned to dataset 0.
    """
    partition_cols = {
        "dataset_id": F.lit(dataset_id or 0).cast("bigint"),
        "ingest_date": F.lit(ingest_date),
    }
    zone = raw_zone(spark, raw_path)
    dates = [ingest_date]
    if (
        raw_path.endswith(".parquet")
        and not zone.exists()
        and Location(spark, raw_path).exists()
    ):
        return spark.read.parquet(raw_path).withColumns(partition_cols)
    if (
        not committed_dates(spark, raw_path, dates)
        and read_manifest(zone, dates).isEmpty()
    ):
        raise MissingInput(f"no committed raw files for {ingest_date} under {raw_path}")
    packed = zone.read(dates) if zone.exists() else _empty_files_df(spark)
    if dataset_id is not None:
        packed = packed.filter(F.col("dataset_id") == dataset_id)
    loose = _read_loose_files(spark, raw_path, dates).join(
        packed, "file_name", "left_anti"
    )
    return packed.unionByName(
        loose.withColumns(partition_cols), allowMissingColumns=True
    )


def read_manifest(zone: Table, dates: list[date] | None = None) -> DataFrame:
    """Read the manifest entries of committed files, which include sizes and digests but no content."""
    return (
        zone.log(dates)
        if zone.exists()
        else _to_manifest_entries(_empty_files_df(zone.spark))
    )


def _empty_files_df(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], _RAW_FILE_SCHEMA).limit(0)


def _to_manifest_entries(files: DataFrame) -> DataFrame:
    return files.withColumns(
        {
            "size_bytes": F.length("content").cast("bigint"),
            "sha256": F.sha2("content", 256),
            "row_count": F.lit(1).cast("bigint"),
        }
    ).drop("content")


@scratch_scope()
def _write_landings(
    pending: DataFrame, sources: DataFrame, zone: Table
) -> LandingResult:
    """Write and commit the pending landings.

    Sizes and digests are computed from the written copies. Nothing is written if `pending` is empty.
    """
    pending = stage(pending)
    pending_count, is_single_date = pending.agg(
        F.count("*"), F.min("ingest_date") == F.max("ingest_date")
    ).first()
    if not pending_count:
        return LandingResult(
            _empty_files_df(zone.spark),
            _to_manifest_entries(_empty_files_df(zone.spark)),
        )
    sources = sources.select("source_path", "modified_at", "content")
    if pending_count <= _SMALL_BATCH_LANDINGS:
        sources = sources.filter(
            F.col("source_path").isin([row.source_path for row in pending.collect()])
        )
    join_fn = join_bulky if pending_count > COPIES_PER_TASK else DataFrame.join
    written = zone.write(
        join_fn(pending, sources, "source_path"), clustered=is_single_date
    )
    return LandingResult(
        written.rows, zone.commit(written, _to_manifest_entries(written.rows))
    )


def land_in_new_zone(
    resolved: DataFrame, sources: DataFrame, raw_path: str
) -> LandingResult | None:
    """Land the resolved requests in an empty zone without a manifest lookup. Returns None if `raw_path` is not empty."""
    zone = raw_zone(resolved.sparkSession, raw_path)
    if zone.exists() or Location(zone.spark, raw_path).names():
        return None
    return _write_landings(get_pending_landings(resolved), sources, zone)


def land_resolved(
    resolved: DataFrame, sources: DataFrame, raw_path: str, force: bool = False
) -> DataFrame:
    """Land the resolved requests, skipping committed files that still exist unless `force` is set.

    Returns the manifest entries for the requested datasets and dates. `is_new` flags those landed by this run.
    """
    if result := land_in_new_zone(resolved, sources, raw_path):
        return result.entries.withColumn("is_new", F.lit(True))

    zone = raw_zone(resolved.sparkSession, raw_path)
    dates = partition_values(resolved)
    requested = resolved.select("dataset_id", "ingest_date").distinct()
    landed_keys = (
        read_landed_files(zone, dates)
        .select(*LANDING_KEY)
        .join(requested, requested.columns, "left_semi")
    )
    packed = read_manifest(zone, dates).join(landed_keys, LANDING_KEY, "left_semi")
    loose = _to_manifest_entries(_read_loose_files(zone.spark, raw_path, dates)).join(
        requested, "ingest_date"
    )
    existing = stage(
        packed.unionByName(
            loose.join(landed_keys, LANDING_KEY, "left_anti"), allowMissingColumns=True
        )
    )
    new_entries = _write_landings(
        get_pending_landings(resolved, None if force else existing), sources, zone
    ).entries
    unchanged_entries = existing.join(new_entries, LANDING_KEY, "left_anti").withColumn(
        "is_new", F.lit(False)
    )
    return unchanged_entries.unionByName(
        new_entries.withColumn("is_new", F.lit(True)), allowMissingColumns=True
    )


def land(
    requests: DataFrame, sources: DataFrame, raw_path: str, force: bool = False
) -> DataFrame:
    """Land every requested source, and report each request's `status` with the landed file's size and digest.

    Only the first valid request per dataset, date and file name is landed: later ones are 'skipped', even if their
    source differs or no longer exists. `force` overwrites files committed by earlier runs. Requests with status
    'invalid_date' or 'missing_source' write nothing.
    """
    resolved = stage(resolve_requests(requests, sources))
    manifest = land_resolved(resolved, sources, raw_path, force).select(
        *LANDING_KEY,
        F.struct(*REQUEST_ORDER).alias("landed_by"),
        "is_new",
        "size_bytes",
        "sha256",
    )
    request_key = F.struct(*REQUEST_ORDER)
    is_fulfilled = ~F.col("is_new") | (request_key >= F.col("landed_by"))
    status = (
        F.when(F.col("ingest_date").isNull(), "invalid_date")
        .when(F.col("is_new") & (request_key == F.col("landed_by")), "landed")
        .when(is_fulfilled, "skipped")
        .otherwise("missing_source")
    )
    return resolved.join(manifest, LANDING_KEY, "left").select(
        "request_id",
        *LANDING_KEY,
        status.alias("status"),
        *[
            F.when(is_fulfilled, F.col(name)).alias(name)
            for name in ("size_bytes", "sha256")
        ],
    )


def land_file(
    spark: SparkSession,
    source_path: str,
    raw_path: str,
    ingest_date: date | str | None = None,
    dataset_id: int = 0,
    force: bool = False,
) -> str:
    """Land one file for an ingest date (default: today). Returns 'landed' or 'skipped'.

    Raises if the date is invalid, or if the source is missing and has not already been landed.
    """
    request = spark.range(1, numPartitions=1).select(
        F.col("id").alias("request_id"),
        F.lit(dataset_id).cast("bigint").alias("dataset_id"),
        F.localtimestamp().alias("requested_at"),
        F.lit(resolve_ingest_date(ingest_date).isoformat()).alias("ingest_date_text"),
        F.lit(source_path).alias("source_path"),
    )
    status = (
        land(request, read_file(spark, source_path), raw_path, force).first().status
    )
    if status == "missing_source":
        raise MissingInput(f"no source file at {source_path}")
    return status


def _join_listing(resolved: DataFrame, listing: DataFrame) -> DataFrame:
    """Return each requested landing key with `had_marker` and `had_file` flags from the folder listing."""
    listed_files, committed_folders = raw_listing(listing)
    requested = resolved.select(*LANDING_KEY).dropna(subset="ingest_date").distinct()
    with_file = requested.join(
        listed_files.select(*LANDING_KEY, F.lit(True).alias("had_file")),
        LANDING_KEY,
        "left",
    )
    with_marker = join_summary(
        with_file,
        committed_folders.withColumn("had_marker", F.lit(True)),
        committed_folders.columns,
    )
    return with_marker.fillna(False, ["had_marker", "had_file"])


def plan_resume(
    requests: DataFrame, sources: DataFrame, listing: DataFrame
) -> DataFrame:
    """Return the requests that `resume_landing` would land. This is a dry run: no content is read or written."""
    resolved = stage(resolve_requests(requests, sources))
    completed = _join_listing(resolved, listing).filter("had_marker AND had_file")
    return get_pending_landings(resolved, completed).select(
        *LANDING_KEY, "request_id", "source_path"
    )


def resume_landing(
    requests: DataFrame, sources: DataFrame, listing: DataFrame, raw_path: str
) -> DataFrame:
    """Resume interrupted runs, using a listing of their raw folders to find incomplete landings.

    A landing is complete only if its folder lists both the file and the `_SUCCESS` marker. The rest are landed,
    overwriting any earlier copy. Returns one row per requested landing with its listing flags and the `action` taken.
    """
    resolved = stage(resolve_requests(requests, sources))
    landings = stage(_join_listing(resolved, listing))
    is_complete = F.col("had_marker") & F.col("had_file")
    result = _write_landings(
        get_pending_landings(resolved, landings.filter(is_complete)),
        sources,
        raw_zone(requests.sparkSession, raw_path),
    )
    action = (
        F.when(is_complete, "skipped")
        .when(F.col("sha256").isNotNull(), "landed")
        .otherwise("missing_source")
    )
    return landings.join(result.entries, LANDING_KEY, "left").select(
        *LANDING_KEY,
        "had_marker",
        "had_file",
        action.alias("action"),
        "source_path",
        "sha256",
    )


def land_rows(
    df: DataFrame, raw_path: str, source_column: str, force: bool = False
) -> Table:
    """Land a row-based source that is too large for one file, leaving its headers and values unchanged.

    Rows are grouped into landings by `ingest_date` and `source_column`, which must not be null. Committed
    landings that still exist are skipped unless `force` is set.
    """
    zone = Table(
        df.sparkSession, raw_path, partition_by="ingest_date", split_by=[source_column]
    )
    if zone.exists() and not force:
        existing = (
            zone.read(partition_values(df), missing_ok=True)
            .select(*zone.unit)
            .distinct()
        )
        pending = stage(
            df.select(*zone.unit).distinct().join(existing, zone.unit, "left_anti")
        )
        if pending.isEmpty():
            return zone
        df = df.join(pending, zone.unit, "left_semi").to(df.schema)
    zone.publish(df, clustered=is_clustered(df))
    return zone
