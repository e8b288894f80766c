"""Detect changes in certificates that hospitals resubmit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storkline.operators.conform import conform
from storkline.operators.skew import with_previous
from storkline.operators.versions import filter_certified
from storkline.register import CERTIFICATE, REGISTER_COLUMNS, VERSION_ORDER


def _with_previous_version(raw_df: DataFrame, *columns: str) -> DataFrame:
    """Return certified rows with their register values as strings (`cells`) and the `previous` certificate version."""
    cells = F.array(*[F.col(name).cast("string") for name in REGISTER_COLUMNS]).alias(
        "cells"
    )
    versions = filter_certified(conform(raw_df)).select(
        CERTIFICATE, *VERSION_ORDER, *columns, cells
    )
    return with_previous(
        versions, CERTIFICATE, VERSION_ORDER, F.struct("row_id", *columns, "cells")
    )


def count_resent_rows(raw_df: DataFrame) -> DataFrame:
    """Count unchanged and corrected resubmissions, grouped by extract and the previous version's extract."""
    is_unchanged = F.col("cells") == F.col("previous.cells")
    return (
        _with_previous_version(raw_df, "extract_id")
        .filter(F.col("previous").isNotNull())
        .groupBy(
            "extract_id", F.col("previous.extract_id").alias("previous_extract_id")
        )
        .agg(
            F.count_if(is_unchanged).alias("repeated_rows"),
            F.count_if(~is_unchanged).alias("corrected_rows"),
        )
    )


def find_corrections(raw_df: DataFrame) -> DataFrame:
    """Return one row per register value that differs from the certificate's previous version."""
    zipped_values = F.arrays_zip(
        F.lit(list(REGISTER_COLUMNS)), "previous.cells", "cells"
    )
    return (
        _with_previous_version(raw_df)
        .filter(F.col("cells") != F.col("previous.cells"))
        .select(
            "*", F.inline(zipped_values).alias("column_name", "old_value", "new_value")
        )
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
        .withColumn("previous_row_id", F.col("previous.row_id"))
        .select(
            "row_id",
            "column_name",
            CERTIFICATE,
            "ingest_date",
            "previous_row_id",
            "old_value",
            "new_value",
        )
    )
