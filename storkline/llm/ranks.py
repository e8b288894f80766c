"""Exact, skew-resistant ranking that avoids sending all rows for a key to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storkline.llm.corpus import row_struct
from storkline.operators.skew import join_summary
from storkline.storage.scratch import stage


def with_rank(
    df: DataFrame, order_by: Sequence[Column | str], by: str | None = None
) -> DataFrame:
    """Set a zero-based `rank` column ordered by `order_by`, either globally or within each non-null value of `by`.

    Rows are range-partitioned and numbered within each partition. Only one count per key and partition is
    shuffled to compute the offsets that convert those row numbers to ranks. Tied rows get consecutive ranks.
    """
    sort_keys = [by, *order_by] if by else list(order_by)
    numbered = stage(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(
            row_struct(),
            (F.col(by) if by else F.lit(0)).alias("key"),
            F.spark_partition_id().alias("part"),
            F.monotonically_increasing_id().alias("number"),
        )
    )
    preceding_rows = F.sum("rows").over(
        Window.partitionBy("key").orderBy("part")
    ) - F.col("rows")
    partition_offsets = (
        numbered.groupBy("key", "part")
        .agg(F.count("*").alias("rows"), F.min("number").alias("first"))
        .select("key", "part", (preceding_rows - F.col("first")).alias("shift"))
    )
    row_with_rank = (
        F.col("row").withField("rank", F.col("number") + F.col("shift")).alias("row")
    )
    return (
        join_summary(numbered, partition_offsets, ["key", "part"], "inner")
        .select(row_with_rank)
        .select("row.*")
    )
