"""Evaluate table-driven validation rules and suggest ranges for columns without a range rule."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storkline.operators.conform import conform
from storkline.register import BIRTHS, MEASURES
from storkline.storage.scratch import stage

NUMERIC_COLUMNS = (*BIRTHS.integers, *MEASURES)
UNBOUNDED_COLUMNS = ("edad_padre", "periodo_de_reporte", *MEASURES)

# Keep values exactly on the boundary, even if floating-point error puts them slightly outside it.
_BOUNDARY_TOLERANCE_FACTOR = 1 + 1e-12


def _value_counts(df: DataFrame, columns: Sequence[str], *group_keys: str) -> DataFrame:
    numeric_df = df.select(
        *group_keys, *[F.col(name).cast("double") for name in columns]
    )
    cells = numeric_df.unpivot(list(group_keys), list(columns), "column_name", "value")
    return cells.groupBy(*group_keys, "column_name", "value").agg(
        F.count("value").alias("rows")
    )


def check_rule_table(
    raw_df: DataFrame,
    rules: DataFrame,
    numeric_columns: Sequence[str] = NUMERIC_COLUMNS,
) -> DataFrame:
    """Return each rule's `status` per ingest date: 'passed', 'failed', or 'skipped' if it does not apply.

    Rules are joined to each date's value counts rather than its rows, so adding rules requires no extra scans.
    """
    cleaned_df = conform(raw_df)
    numeric_columns = [name for name in numeric_columns if name in cleaned_df.columns]
    kind = F.col("kind")
    column = F.col("column_name")
    value = F.col("value")
    is_applicable = kind.isin("range", "integral") & column.isin(numeric_columns)
    # Spark sorts NaN above every number, so a NaN upper bound already acts as unbounded.
    out_of_range = ((value < F.col("low")) & ~F.isnan("low")) | (value > F.col("high"))
    is_violation = F.when(kind == "range", out_of_range).otherwise(
        value != F.rint(value)
    )
    counts = (
        _value_counts(cleaned_df, numeric_columns, "ingest_date")
        .join(rules.filter(is_applicable), "column_name")
        .groupBy("ingest_date", "rule_id")
        .agg(
            F.sum("rows").alias("checked"),
            F.sum(F.when(is_violation, F.col("rows")).otherwise(0)).alias("violations"),
        )
    )
    passed = F.when(kind == "required", column.isin(cleaned_df.columns)).otherwise(
        F.col("violations") == 0
    )
    status = F.when(passed, "passed").when(~passed, "failed").otherwise("skipped")
    dates = raw_df.agg(F.collect_set("ingest_date")).scalar()
    return (
        rules.withColumn("ingest_date", F.explode(dates))
        .join(counts, ["ingest_date", "rule_id"], "left")
        .select(
            "ingest_date", "rule_id", status.alias("status"), "checked", "violations"
        )
    )


def _lookup_by_column(mapping: dict[str, float]) -> Column:
    """Look up each row's `column_name` in `mapping`, returning null if it is absent."""
    return F.coalesce(
        *[
            F.when(F.col("column_name") == name, value)
            for name, value in mapping.items()
        ]
    )


def _filter_within_bounds(
    counts: DataFrame, bounds: dict[str, tuple[float, float]]
) -> DataFrame:
    low, high = (
        _lookup_by_column({name: pair[index] for name, pair in bounds.items()})
        for index in (0, 1)
    )
    return counts.filter(F.col("value").between(low, high))


def _summary_stats(counts: DataFrame) -> DataFrame:
    value, frequency = F.col("value"), F.col("rows")
    # Scaling by a power of two is exact and prevents the sum from overflowing on very large values.
    mean = F.sum(value * 2.0**-64 * frequency) / F.sum(frequency) * 2.0**64
    return counts.groupBy("column_name").agg(
        F.sum(frequency).alias("kept"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        mean.alias("mean"),
    )


def _sigma_clip_bounds(
    counts: DataFrame, sigmas: float
) -> dict[str, tuple[float, float]]:
    """Run one sigma-clipping iteration and return new bounds for the columns that have outliers."""
    stats = _summary_stats(counts).filter("low < high")
    scale = F.greatest(-F.col("low"), "high")
    scaled_deviation = F.try_divide(F.col("value") / 2 - F.col("mean") / 2, scale)
    stddev = (
        F.sqrt(
            F.sum(scaled_deviation * scaled_deviation * F.col("rows")) / F.sum("rows")
        )
        * 2
        * scale
    )
    grouped = counts.join(stats, "column_name").groupBy(
        "column_name", "low", "high", "mean"
    )
    return {
        name: (max(low, mean - margin), min(high, mean + margin))
        for name, low, high, mean, margin in grouped.agg(
            stddev * (sigmas * _BOUNDARY_TOLERANCE_FACTOR)
        ).collect()
        if low < mean - margin or high > mean + margin
    }


def suggest_ranges(
    raw_df: DataFrame, columns: Sequence[str] = UNBOUNDED_COLUMNS, sigmas: float = 4.0
) -> DataFrame:
    """Suggest a valid range for each column by sigma clipping until no outliers remain.

    An outlier is more than `sigmas` standard deviations from the mean of the remaining values. The input
    is scanned once; each iteration reads the staged value counts and collects at most one row per column.
    """
    counts = stage(_value_counts(conform(raw_df), columns).filter("rows > 0"))
    bounds = active_bounds = dict.fromkeys(columns, (-math.inf, math.inf))
    iterations = dict.fromkeys(columns, 0)
    while active_bounds := _sigma_clip_bounds(
        _filter_within_bounds(counts, active_bounds), sigmas
    ):
        bounds = bounds | active_bounds
        iterations |= {name: iterations[name] + 1 for name in active_bounds}

    names_df = raw_df.sparkSession.tvf.explode(F.lit(list(columns))).toDF("column_name")
    totals = counts.groupBy("column_name").agg(F.sum("rows").alias("value_count"))
    outlier_count = (F.col("value_count") - F.col("kept")).alias("outliers")
    return (
        names_df.join(totals, "column_name", "left")
        .join(
            _summary_stats(_filter_within_bounds(counts, bounds)), "column_name", "left"
        )
        .fillna(0, ["value_count", "kept"])
        .select(
            "column_name",
            "value_count",
            outlier_count,
            _lookup_by_column(iterations).alias("rounds"),
            "low",
            "high",
            "mean",
        )
    )
