"""Exact profiling of cleaned columns and distribution drift between ingest dates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storkline.functions.names import raw_label
from storkline.operators.calendar import ingest_calendar
from storkline.operators.conform import conform
from storkline.register import BIRTHS, MEASURES, TEXT_COLUMNS

_VALUE_TYPES = ("string", "bigint", "double")


def profile_columns(
    raw_df: DataFrame, columns: Sequence[str] = (*TEXT_COLUMNS, *MEASURES)
) -> DataFrame:
    """Compute null and distinct counts per column, plus min/max for numbers and max length and mode for strings.

    All statistics are derived from one table of value counts, so the input is scanned once.
    """
    cleaned_df = conform(raw_df)
    dtypes = dict(cleaned_df.dtypes)

    def to_value_struct(name: str) -> Column:
        # Use one field per type, since casting everything to double would lose precision on large integers.
        value_type = dtypes[name] if dtypes[name] in _VALUE_TYPES else "string"
        fields = [
            (F.col(name) if dtype == value_type else F.lit(None))
            .cast(dtype)
            .alias(dtype)
            for dtype in _VALUE_TYPES
        ]
        return F.struct(F.lit(name).alias("column_name"), *fields)

    text = F.col("string")
    number = F.coalesce("double", F.col("bigint").cast("double"))
    frequency = F.col("count")
    has_value = text.isNotNull() | number.isNotNull()
    mode = F.min(
        F.when(
            text.isNotNull(), F.struct((-frequency).alias("rarity"), text.alias("text"))
        )
    )
    profiles = (
        cleaned_df.select(F.inline(F.array(*map(to_value_struct, columns))))
        .groupBy("column_name", *_VALUE_TYPES)
        .count()
        .groupBy("column_name")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(F.when(~has_value, frequency)).alias("null_count"),
            F.count_if(has_value).alias("distinct_count"),
            F.min(number).alias("min_number"),
            F.max(number).alias("max_number"),
            F.max(F.length(text)).alias("max_length"),
            mode.text.alias("top_value"),
            (-mode.rarity).alias("top_count"),
        )
    )
    names_df = raw_df.sparkSession.tvf.explode(F.lit(list(columns))).toDF("column_name")
    return names_df.join(profiles, "column_name", "left").fillna(
        0, ["row_count", "null_count", "distinct_count"]
    )


def measure_label_drift(
    raw_df: DataFrame, columns: Sequence[str] = BIRTHS.categoricals
) -> DataFrame:
    """Return distinct and new label counts and the distance from the previous date, per column and ingest date.

    The metric is the total variation distance between the two label distributions, or one minus their overlap.
    Only labels present on both dates contribute to the overlap, so absent labels need no zero-count rows.
    """
    date_totals = raw_df.groupBy("ingest_date").agg(F.count("*").alias("date_rows"))
    label_counts = (
        raw_df.unpivot("ingest_date", list(columns), "column_name", "cell")
        .groupBy("column_name", "ingest_date", "cell")
        .count()
        .groupBy("column_name", "ingest_date", raw_label(F.col("cell")).alias("label"))
        .agg(F.sum("count").cast("double").alias("rows"))
        .join(
            ingest_calendar(date_totals).join(date_totals, "ingest_date"), "ingest_date"
        )
    )
    label_window = Window.partitionBy("column_name", "label").orderBy("date_no")
    lagged_df = label_counts.withColumn(
        "before", F.lag(F.struct("date_no", "rows", "date_rows")).over(label_window)
    )

    previous = F.when(F.col("before.date_no") == F.col("date_no") - 1, F.col("before"))
    # Compare proportions over a common denominator so that identical distributions give exactly 0.
    scaled_overlap = F.least(
        F.col("rows") * previous.date_rows, previous.rows * F.col("date_rows")
    )
    overlap = F.sum(scaled_overlap) / F.max(
        previous.date_rows * F.col("date_rows").cast("double")
    )
    return lagged_df.groupBy("column_name", "ingest_date").agg(
        F.count("label").alias("label_count"),
        F.count_if(F.col("label").isNotNull() & F.col("before").isNull()).alias(
            "new_labels"
        ),
        F.when(F.max("date_no") > 1, 1 - F.coalesce(overlap, F.lit(0.0))).alias(
            "distance"
        ),
    )
