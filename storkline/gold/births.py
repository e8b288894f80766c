"""Current birth records for statistics, read from a row- or sheet-based silver table, or directly from raw rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storkline.functions.numbers import to_double, to_integer
from storkline.jobs.silver_files import sheet_columns
from storkline.operators.versions import current_births, last_versions
from storkline.register import CERTIFICATE, MEASURES, REGISTER_COLUMNS
from storkline.sources.tables import read_table
from storkline.storage.table import Table

# The subset of these columns present in a sheet-based table forms its composite row key and sort order.
_SHEET_ROW_ORDER = (
    "ingest_date",
    "_received_at",
    "_file_id",
    "_dataset_id",
    "_source_path",
    "_source",
    "_row_no",
)


def _as_birth_rows(sheet_rows: DataFrame) -> DataFrame:
    """Conform published sheet rows to the cleaned birth schema, using the dataset id as the hospital id.

    Empty rows are dropped. `origin` is a row key that stays stable across redeliveries of the same file.
    """

    def col_or_null(name: str) -> Column:
        return F.col(name) if name in sheet_rows.columns else F.lit(None).cast("string")

    dataset_id = (
        F.col("_dataset_id") if "_dataset_id" in sheet_rows.columns else F.lit(0)
    )
    return sheet_rows.dropna(how="all", subset=sheet_columns(sheet_rows)).select(
        F.struct("_sha256", "_row_no").alias("origin"),
        F.struct(
            *[name for name in _SHEET_ROW_ORDER if name in sheet_rows.columns]
        ).alias("row_id"),
        dataset_id.cast("bigint").alias("hospital_id"),
        "ingest_date",
        *[
            to_integer(col_or_null(name)).alias(name)
            for name in (CERTIFICATE, "id_madre")
        ],
        *REGISTER_COLUMNS,
        col_or_null("tipo_parto").alias("tipo_parto"),
        *[to_double(col_or_null(name)).alias(name) for name in MEASURES],
    )


def get_current_births(silver: Table) -> DataFrame:
    """Return one row per birth, excluding the free-text notes.

    Keeps the latest version of each certificate and all records without a certificate.
    """
    df = silver.read()
    if "_row_no" in df.columns:
        return last_versions(_as_birth_rows(df), uncertified_by="origin").drop("origin")
    return last_versions(df.drop("observaciones"))


def read_births(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current births from a directory of register tables, cleaning them on the fly."""
    return current_births(read_table(spark, data_dir, "birth_rows"))
