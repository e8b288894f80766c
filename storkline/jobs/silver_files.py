"""Silver job for delivered files: conform each file, validate it against the contract and publish the valid ones.

Each file is decoded once. Its verdict is logged to `<silver>/_verdicts` before any of its rows are
written to silver, and a rejected file does not block the others.

Every retained sheet column becomes a silver column. Lineage columns are prefixed with an underscore,
so they cannot collide with sheet columns. Tables are partitioned by `ingest_date`.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storkline.contract import OK, Contract
from storkline.functions.dates import resolve_ingest_date
from storkline.jobs.landing import read_raw_files
from storkline.operators.sheets import (
    OTHER_COLUMNS,
    conform_sheets,
    data_rows,
    repair_headers,
    sheet_cells,
    sheet_verdicts,
)
from storkline.operators.skew import top_n_per_key
from storkline.register import BIRTHS, SHEET_NAME
from storkline.sources.sheets import file_columns, read_csv_texts, read_workbooks
from storkline.storage.commits import COMMIT_ID, CommitLog
from storkline.storage.scratch import scratch_scope, stage
from storkline.storage.table import Table, WriteResult

# Columns that distinguish versions of the same file.
_FILE_VERSION_COLUMNS = ("sha256", "modified_at")
_PROFILE_COLUMNS = ("row_count", "column_count", "column_names")
_DELIVERY_ORDER = ["received_at", "file_id"]


@dataclass(frozen=True)
class ValidatedFiles:
    """Cleaned rows and per-file verdicts for a set of files. `identity` lists the columns that identify a file."""

    identity: list[str]
    rows: DataFrame
    verdicts: DataFrame

    @property
    def passed(self) -> DataFrame:
        return self.verdicts.filter(F.col("verdict") == OK)

    @property
    def rejected(self) -> DataFrame:
        return self.verdicts.filter(F.col("verdict") != OK)


def stored_name(column_name: str) -> str:
    """Return a sheet column's name in silver, appending '_' if the name is empty or reserved."""
    return (
        f"{column_name}_"
        if column_name in ("", "ingest_date", COMMIT_ID)
        else column_name
    )


def sheet_columns(silver_df: DataFrame) -> list[str]:
    """Return the silver columns that came from the source sheets, excluding metadata."""
    return [
        name
        for name in silver_df.columns
        if name == "_" or not (name.startswith("_") or name == "ingest_date")
    ]


def sheet_table(spark: SparkSession, silver_path: str, *overwrite_keys: str) -> Table:
    """Return a silver sheet table that is overwritten by ingest date, or by `overwrite_keys` within a date."""
    return Table(
        spark, silver_path, "ingest_date", [f"_{name}" for name in overwrite_keys]
    )


def read_publish_log(silver: Table, dates: list[date] | None = None) -> DataFrame:
    """Read a sheet table's log, optionally filtered to `dates`, stripping the underscore prefix from column names."""
    log = silver.log(dates)
    return log.toDF(*[name.removeprefix("_") for name in log.columns])


def with_digest(files: DataFrame) -> DataFrame:
    """Add a `sha256` content hash, which gold uses to detect redelivered files."""
    return files.withColumn("sha256", F.sha2("content", 256))


def validation_log(spark: SparkSession, silver_path: str) -> CommitLog:
    """Return the verdict log for all files submitted to a silver table. The latest entry per file is current."""
    return CommitLog(spark, f"{silver_path}/_verdicts")


def validate_files(
    blocks: DataFrame, silver_path: str, contract: Contract = BIRTHS
) -> ValidatedFiles:
    """Conform and validate the files in `blocks` and log the verdicts. Requires an `ingest_date` column."""
    id_columns = file_columns(blocks)
    conformed = stage(conform_sheets(blocks, contract))
    log = validation_log(blocks.sparkSession, silver_path)
    key_columns = [name for name in id_columns if name not in _FILE_VERSION_COLUMNS]
    verdicts = log.append(
        log.new_id(), sheet_verdicts(conformed, contract), key_columns
    )
    return ValidatedFiles(id_columns, data_rows(conformed), verdicts)


def _prefix_metadata_columns(df: DataFrame, names: list[str]) -> DataFrame:
    return df.withColumnsRenamed(
        {name: f"_{name}" for name in names if name != "ingest_date"}
    )


def _write_rows(
    validated: ValidatedFiles, silver: Table, files: DataFrame | None = None
) -> WriteResult:
    """Write the rows of `files` (default: all valid files) using the union of their columns."""
    if files is None:
        files = validated.passed
        df = validated.rows.join(validated.rejected, validated.identity, "left_anti")
    else:
        df = validated.rows.join(files, validated.identity, "left_semi")
    is_single_date = F.min("ingest_date").eqNullSafe(F.max("ingest_date"))
    headers = files.select("ingest_date", F.explode("column_names").alias("name"))
    names, clustered = headers.agg(F.collect_set("name"), is_single_date).first()

    df = _prefix_metadata_columns(df, [*validated.identity, "row_no", OTHER_COLUMNS])
    extra_columns = sorted(set(names).difference(sheet_columns(df)))
    wide_df = df.selectExpr(
        "*",
        *[
            f"_{OTHER_COLUMNS}['{name}'] AS `{stored_name(name)}`"
            for name in extra_columns
        ],
    )
    return silver.write(wide_df.drop(f"_{OTHER_COLUMNS}"), clustered)


def publish_files(
    validated: ValidatedFiles, silver: Table, files: DataFrame | None = None
) -> DataFrame:
    """Publish `files` (default: all valid files). Each overwrites its key in `silver`, even if it has no rows.

    Records each file's column names in the log and returns the rows as stored.
    """
    write_result = _write_rows(validated, silver, files)
    log = (validated.passed if files is None else files).select(
        *validated.identity, *_PROFILE_COLUMNS
    )
    silver.commit(write_result, _prefix_metadata_columns(log, validated.identity))
    return write_result.rows


@scratch_scope()
def publish_workbooks(
    spark: SparkSession,
    raw_path: str,
    silver_path: str,
    ingest_date: date | str | None = None,
    sheet_name: str = SHEET_NAME,
    contract: Contract = BIRTHS,
) -> DataFrame:
    """Overwrite the silver partition for `ingest_date` (default: today) with the valid raw workbooks.

    The whole partition is replaced, unless no workbook is valid, in which case it is left unchanged. Returns
    the verdicts. Raises if the date has no raw files.
    """
    files = read_raw_files(spark, raw_path, resolve_ingest_date(ingest_date))
    id_columns = [
        name
        for name in ("ingest_date", "dataset_id", "source_path")
        if name in files.columns
    ]
    blocks = read_workbooks(
        with_digest(files.select(*id_columns, "content")), sheet_name
    )
    validated = validate_files(blocks, silver_path, contract)
    silver = sheet_table(spark, silver_path)
    totals = F.count("*").alias("file_count"), F.sum("row_count").alias("row_count")
    silver.commit(
        _write_rows(validated, silver),
        validated.passed.groupBy("ingest_date").agg(*totals),
    )
    return validated.verdicts


@scratch_scope()
def publish_csv(
    exports: DataFrame,
    silver_path: str,
    contract: Contract = BIRTHS,
    repair: bool = False,
) -> DataFrame:
    """Publish valid CSV exports to silver and return the verdicts. A redelivered file replaces only its own rows.

    If `repair` is set, obvious header typos are corrected so that their columns are still recognised.
    """
    blocks = read_csv_texts(with_digest(exports))
    if repair:
        blocks = repair_headers(blocks, contract).drop("repaired_columns")
    validated = validate_files(blocks, silver_path, contract)
    publish_files(validated, sheet_table(exports.sparkSession, silver_path, "file_id"))
    return validated.verdicts


@scratch_scope()
def publish_sources(
    workbooks: DataFrame,
    exports: DataFrame,
    silver_path: str,
    contract: Contract = BIRTHS,
) -> DataFrame:
    """Publish valid workbooks and CSV exports to one silver table and return their rows as stored.

    Both inputs require `ingest_date`. Files are keyed by `_source_kind` and `_source` (the path or file id).
    """

    def with_source_key(files: DataFrame, kind: str, id_column: str) -> DataFrame:
        keys = (
            F.lit(kind).alias("source_kind"),
            F.col(id_column).cast("string").alias("source"),
            "ingest_date",
        )
        return with_digest(files.select(*keys, "content"))

    blocks = read_workbooks(with_source_key(workbooks, "workbook", "source_path"))
    validated = validate_files(
        blocks.unionByName(read_csv_texts(with_source_key(exports, "csv", "file_id"))),
        silver_path,
        contract,
    )
    return publish_files(
        validated,
        sheet_table(exports.sparkSession, silver_path, "source_kind", "source"),
    )


@scratch_scope()
def republish(
    exports: DataFrame, silver_path: str, contract: Contract = BIRTHS
) -> DataFrame:
    """Apply each delivery as a full snapshot of its dataset and ingest date, and return a per-partition summary.

    The latest valid file overwrites the partition, unless silver already has a newer delivery.
    """
    silver = sheet_table(exports.sparkSession, silver_path, "dataset_id")
    validated = validate_files(
        read_csv_texts(with_digest(exports)), silver_path, contract
    )
    partition_keys = ["dataset_id", "ingest_date"]
    delivery_order = F.struct(*_DELIVERY_ORDER)
    latest = top_n_per_key(validated.passed, partition_keys, [delivery_order.desc()])
    if silver.exists():
        latest = latest.join(
            read_publish_log(silver).select(
                *partition_keys, delivery_order.alias("held")
            ),
            partition_keys,
            "left",
        )
        latest = latest.filter(
            F.col("held").isNull() | (delivery_order > F.col("held"))
        )
    publish_files(validated, silver, stage(latest))

    partition_stats = validated.verdicts.groupBy(*partition_keys).agg(
        F.count("*").alias("deliveries"),
        F.count_if(F.col("verdict") != OK).alias("rejected"),
        F.max_by("verdict", delivery_order).alias("last_verdict"),
    )
    published = read_publish_log(silver).select(
        *partition_keys, F.col("file_id").alias("published_file_id"), "row_count"
    )
    return partition_stats.join(published, partition_keys, "left")


def _count_files_by_column(verdicts: DataFrame) -> DataFrame:
    return (
        verdicts.select(
            "ingest_date", "row_count", F.explode("column_names").alias("column_name")
        )
        .filter(F.col("column_name") != "")
        .groupBy("column_name")
        .agg(
            F.count("*").alias("file_count"),
            F.min("ingest_date").alias("first_ingest_date"),
            F.max("ingest_date").alias("last_ingest_date"),
            F.sum("row_count").alias("present_rows"),
        )
    )


def unpivot_non_null_cells(
    silver_df: DataFrame, columns: list[str], keep: list[str]
) -> DataFrame:
    """Unpivot `columns` into `column_name` and string `value`, dropping nulls and retaining the `keep` columns."""
    map_entries = ", ".join(
        f"'{name.removesuffix('_')}', CAST(`{name}` AS STRING)" for name in columns
    )
    explode_expr = f"explode(CAST(map({map_entries}) AS MAP<STRING, STRING>)) AS (column_name, value)"
    return silver_df.selectExpr(*keep, explode_expr).filter("value IS NOT NULL")


@scratch_scope()
def combine_columns(
    exports: DataFrame, table_path: str, contract: Contract = BIRTHS
) -> DataFrame:
    """Union valid CSV exports by column name into one table and return per-column coverage statistics."""
    validated = validate_files(
        read_csv_texts(with_digest(exports)), table_path, contract
    )
    df = publish_files(
        validated, sheet_table(exports.sparkSession, table_path, "file_id")
    )

    column_stats = _count_files_by_column(validated.passed)
    cells = unpivot_non_null_cells(df, sheet_columns(df), keep=[])
    non_null_count = F.coalesce("count", F.lit(0))
    total_rows = validated.passed.agg(F.sum("row_count")).scalar()
    return column_stats.join(
        cells.groupBy("column_name").count(), "column_name", "left"
    ).select(
        *column_stats.drop("present_rows").columns,
        non_null_count.alias("filled_rows"),
        (F.col("present_rows") - non_null_count).alias("null_rows"),
        (total_rows - F.col("present_rows")).alias("absent_rows"),
    )


def unpack_workbooks(
    workbooks: DataFrame, report_path: str, sheet_name: str = SHEET_NAME
) -> DataFrame:
    """Return the raw cells of readable workbooks, and report unreadable ones with their errors at `report_path`."""
    blocks = stage(
        read_workbooks(workbooks.select("source_path", "content"), sheet_name)
    )
    unreadable = blocks.filter(F.col("problem").isNotNull()).select(
        "source_path", "problem"
    )
    Table(workbooks.sparkSession, report_path).publish(unreadable)
    return sheet_cells(blocks)
