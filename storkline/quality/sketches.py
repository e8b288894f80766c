"""Approximate profiling with mergeable sketches. The input is scanned once and only the sketches are shuffled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storkline.operators.conform import conform
from storkline.operators.skew import task_salt
from storkline.register import CERTIFICATE, MEASURES, TEXT_COLUMNS
from storkline.storage.table import Table

PERCENTILES = (1, 25, 50, 75, 99)

# 2^14 registers give a standard error of 0.8% in 16 KB.
_HLL_PRECISION = 14
# Rank error is below 0.15% with 99% confidence.
_KLL_SKETCH_SIZE = 2000
# Count error is at most 3.5 / _TRACKED_VALUES of the total count.
_TRACKED_VALUES = 3000
_REPORTED_VALUES = 600


def _aggregate_by_column(columns: Sequence[str], **aggregations) -> Column:
    """Build an array with one struct per column, holding its name, non-null count and each named aggregate."""
    return F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.count(name).alias("value_count"),
                *[agg_fn(name).alias(alias) for alias, agg_fn in aggregations.items()],
            )
            for name in columns
        ]
    ).alias("columns")


def store_id_sketches(
    df: DataFrame, table_path: str, columns: Sequence[str] = (CERTIFICATE, "id_madre")
) -> Table:
    """Upsert the HyperLogLog sketches for the ingest dates in `df`."""
    sketches = (
        df.groupBy("ingest_date")
        .agg(
            _aggregate_by_column(
                columns, sketch=lambda name: F.hll_sketch_agg(name, _HLL_PRECISION)
            )
        )
        .select(
            F.year("ingest_date").alias("ingest_year"),
            "ingest_date",
            F.inline("columns"),
        )
    )
    table = Table(df.sparkSession, table_path, "ingest_year", ["ingest_date"])
    table.publish(sketches)
    return table


def distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate per-date and cumulative distinct counts using only the stored sketches."""
    cumulative_window = Window.partitionBy("column_name").orderBy("ingest_date")
    return sketches.select(
        "ingest_date",
        "column_name",
        "value_count",
        F.hll_sketch_estimate("sketch").alias("distinct_on_date"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "distinct_to_date"
        ),
    )


def numeric_quantiles(
    raw_df: DataFrame,
    columns: Sequence[str] = ("edad_madre", "edad_padre", *MEASURES),
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Estimate percentiles of the cleaned columns per hospital and overall (null `hospital_id`).

    KLL sketches are merged in stages (per task group, per hospital, then overall), so no task receives them all.
    """

    def build_sketch(name: str) -> Column:
        return F.kll_sketch_agg_double(F.col(name).cast("double"), _KLL_SKETCH_SIZE)

    estimates = F.kll_sketch_get_quantile_double(
        "sketch", F.lit([pct / 100 for pct in percentiles])
    )
    by_percentile = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), estimates)
    ).alias("pct", "estimate")
    return (
        conform(raw_df)
        .groupBy("hospital_id", task_salt())
        .agg(_aggregate_by_column(columns, sketch=build_sketch))
        .select("hospital_id", F.inline("columns"))
        .filter("value_count > 0")
        .groupingSets(
            [["column_name", "hospital_id"], ["column_name"]],
            "column_name",
            "hospital_id",
        )
        .agg(
            F.sum("value_count").alias("value_count"),
            F.kll_merge_agg_double("sketch").alias("sketch"),
        )
        .select("hospital_id", "column_name", "value_count", by_percentile)
        .select("hospital_id", "column_name", "pct", "value_count", "estimate")
    )


def frequent_values(
    raw_df: DataFrame, columns: Sequence[str] = TEXT_COLUMNS
) -> DataFrame:
    """Return all raw values that make up at least 1% of a column's non-null values, and none below 0.5%.

    Each task group's count error is under 0.2% of its input, so the summed counts have the same error bound.
    """

    def approx_top_k(name: str) -> Column:
        return F.call_function(
            "approx_top_k", F.col(name), F.lit(_REPORTED_VALUES), F.lit(_TRACKED_VALUES)
        )

    return (
        raw_df.groupBy(task_salt())
        .agg(_aggregate_by_column(columns, commonest=approx_top_k))
        .select(F.inline("columns"))
        .withColumn(
            "value_count", F.sum("value_count").over(Window.partitionBy("column_name"))
        )
        .select(
            "column_name",
            "value_count",
            F.inline("commonest").alias("cell_text", "rows"),
        )
        .groupBy("column_name", "cell_text")
        .agg(
            F.sum("rows").alias("estimated_rows"),
            F.max("value_count").alias("value_count"),
        )
        .filter(
            F.col("cell_text").isNotNull()
            & (F.col("estimated_rows") >= 0.0075 * F.col("value_count"))
        )
    )
