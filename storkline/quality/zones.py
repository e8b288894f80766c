"""Audit zone listings and the drop folder for files left by interrupted runs and duplicate deliveries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storkline.jobs.landing import (
    LANDING_KEY,
    REQUEST_ORDER,
    read_landed_files,
    read_manifest,
    raw_zone,
    resolve_requests,
    filter_valid_requests,
)
from storkline.operators.skew import join_summary, top_n_per_key
from storkline.sources.listing import (
    FOLDER_KEY,
    MARKER,
    folder_date,
    latest_entries,
    raw_listing,
)
from storkline.storage.scratch import stage


def folder_states(entries: DataFrame) -> DataFrame:
    """Return one row per folder with its `state`: 'committed', 'uncommitted', 'marker_only' or 'empty'."""
    name = F.col("entry_name")
    is_data = ~name.startswith("_") & ~name.startswith(".")
    folders = (
        latest_entries(entries)
        .groupBy(*FOLDER_KEY)
        .agg(
            F.count_if(is_data).alias("data_files"),
            F.coalesce(F.sum(F.when(is_data, F.col("size_bytes"))), F.lit(0)).alias(
                "data_bytes"
            ),
            F.max(F.when(name == MARKER, F.col("modified_at"))).alias("committed_at"),
        )
    )
    has_data = F.col("data_files") > 0
    has_marker = F.col("committed_at").isNotNull()
    state = (
        F.when(has_data & has_marker, "committed")
        .when(has_data, "uncommitted")
        .when(has_marker, "marker_only")
        .otherwise("empty")
    )
    ingest_date = folder_date(F.col("folder")).alias("ingest_date")
    return folders.select(
        *FOLDER_KEY,
        ingest_date,
        "data_files",
        "data_bytes",
        "committed_at",
        state.alias("state")
    )


def folders_to_rerun(entries: DataFrame) -> DataFrame:
    """Return committed raw folders whose corresponding silver folder is 'never_run', 'unfinished' or 'stale'."""
    is_raw = F.col("layer") == "raw"
    is_silver = F.col("layer") == "silver"
    is_committed = F.col("state") == "committed"
    layer_states = (
        folder_states(entries)
        .groupBy("dataset_id", "folder")
        .agg(
            F.bool_or(F.when(is_raw, is_committed)).alias("raw_committed"),
            F.bool_or(F.when(is_silver, is_committed)).alias("silver_committed"),
            F.max(F.when(is_raw, F.col("committed_at"))).alias("raw_marked_at"),
            F.max(F.when(is_silver, F.col("committed_at"))).alias("silver_marked_at"),
        )
    )
    reason = (
        F.when(F.col("silver_committed").isNull(), "never_run")
        .when(~F.col("silver_committed"), "unfinished")
        .when(F.col("silver_marked_at") < F.col("raw_marked_at"), "stale")
    )
    return layer_states.filter(F.col("raw_committed") & reason.isNotNull()).select(
        "dataset_id",
        "folder",
        reason.alias("reason"),
        "raw_marked_at",
        "silver_marked_at",
    )


def find_changed_sources(
    requests: DataFrame, sources: DataFrame, entries: DataFrame
) -> DataFrame:
    """Find committed raw files whose latest requested source has a different size or modification time.

    The landing job skips committed files, so a corrected source would otherwise go undetected.
    """
    source_metadata = sources.select(
        "source_path",
        F.length("content").cast("bigint").alias("source_bytes"),
        F.col("modified_at").alias("source_modified_at"),
    )
    newest_first = [F.desc(name) for name in REQUEST_ORDER]
    latest_requests = top_n_per_key(
        filter_valid_requests(resolve_requests(requests, sources)),
        LANDING_KEY,
        newest_first,
    )
    raw_files, committed_folders = raw_listing(entries)
    landed_files = join_summary(
        raw_files, committed_folders, committed_folders.columns, "left_semi"
    ).withColumnsRenamed(
        {"size_bytes": "landed_bytes", "modified_at": "landed_modified_at"}
    )
    same_size = F.col("source_bytes").eqNullSafe(F.col("landed_bytes"))
    return (
        latest_requests.join(landed_files, LANDING_KEY)
        .join(source_metadata, "source_path")
        .filter(
            ~same_size | (F.col("source_modified_at") != F.col("landed_modified_at"))
        )
        .select(
            *LANDING_KEY,
            "source_path",
            "source_bytes",
            "landed_bytes",
            "source_modified_at",
            "landed_modified_at"
        )
    )


def verify_raw_zone(
    spark: SparkSession, raw_path: str, dates: list[date] | None = None
) -> DataFrame:
    """Classify each committed raw file as 'intact', 'altered' or 'missing', optionally only for the given ingest dates.

    Checksums are recomputed from file contents because the raw zone is the only source for rebuilding silver.
    """
    zone = raw_zone(spark, raw_path)
    digest = F.col("digest")
    digests = read_landed_files(zone, dates).select(
        *LANDING_KEY, F.sha2("content", 256).alias("digest")
    )
    state = (
        F.when(digest.isNull(), "missing")
        .when(digest == F.col("sha256"), "intact")
        .otherwise("altered")
    )
    return (
        read_manifest(zone, dates)
        .join(digests, LANDING_KEY, "left")
        .select(*LANDING_KEY, "sha256", state.alias("state"))
    )


def find_duplicate_files(sources: DataFrame) -> DataFrame:
    """Find files with identical content, treating the earliest in each group as the original.

    File contents are read once and only their SHA-256 digests are shuffled.
    """
    digests = stage(
        sources.select(
            "source_path",
            "modified_at",
            F.sha2("content", 256).alias("sha256"),
            F.length("content").cast("bigint").alias("size_bytes"),
        )
    )
    original_path = F.min(F.struct("modified_at", "source_path")).source_path
    groups = digests.groupBy("sha256").agg(
        F.count("*").alias("copies"), original_path.alias("original_path")
    )
    return join_summary(digests, groups.filter("copies > 1"), "sha256", "inner").select(
        "source_path", "sha256", "size_bytes", "copies", "original_path"
    )
