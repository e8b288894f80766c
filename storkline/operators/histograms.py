"""Exact order statistics from value counts.

Values in days, years and grams have low cardinality, so counting them first gives a bounded histogram per
group and avoids sorting the group's rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def histogram(df: DataFrame, group_columns: list[str], value: Column) -> DataFrame:
    """Count `rows` per group and `value`, with the inclusive cumulative (`up_to`) and `total` non-null counts."""
    window = Window.partitionBy(*group_columns)
    non_null_count = F.when(F.col("value").isNotNull(), F.col("rows"))
    return (
        df.groupBy(*group_columns, value.alias("value"))
        .agg(F.count("*").alias("rows"))
        .withColumns(
            {
                "up_to": F.sum(non_null_count).over(window.orderBy("value")),
                "total": F.sum(non_null_count).over(window),
            }
        )
    )


def value_at_rank(rank: Column) -> Column:
    """Aggregate a histogram to its value at the 1-based `rank`. Fractional ranks are rounded up."""
    return F.min(F.when(F.col("up_to") >= rank, F.col("value")))
