"""Nowcast births that have occurred but have not been reported yet.

Recent months are undercounted because hospitals report some births up to a year late. The reporting delay
distribution is estimated from older months and used to correct the counts (Lawless, 1994).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storkline.functions.dates import birth_date
from storkline.operators.conform import filter_in_range
from storkline.operators.versions import first_versions
from storkline.storage.scratch import stage


def _build_reporting_triangle(raw: DataFrame) -> DataFrame:
    """Count births by birth month and first-report `delay`, and add each month's `age`. Both are in months.

    Each row without a certificate counts as a separate birth.
    Months before the first ingest are excluded because their early reports never reached the register.
    """
    ingest_month = F.trunc("ingest_date", "month")
    first_month, last_month = (
        raw.agg(agg_fn(ingest_month)).scalar() for agg_fn in (F.min, F.max)
    )
    return (
        first_versions(filter_in_range(raw))
        .withColumn(
            "month_start", F.trunc(birth_date(F.col("fecha_nacimiento")), "month")
        )
        .groupBy(
            "month_start",
            F.months_between(ingest_month, "month_start").cast("int").alias("delay"),
        )
        .agg(F.count("*").alias("births"))
        .filter((F.col("month_start") >= first_month) & (F.col("delay") >= 0))
        .withColumn("age", F.months_between(last_month, "month_start").cast("int"))
    )


def nowcast_births(raw: DataFrame) -> DataFrame:
    """Return the reported births, estimated completeness and estimated total for each birth month."""
    triangle = stage(_build_reporting_triangle(raw))
    births = F.col("births")
    # Of the births reported within `step` months, the share already reported within `step - 1` months.
    previously_reported_share = F.sum(
        F.when(F.col("delay") < F.col("step"), births).otherwise(0)
    ) / F.sum(births)
    step_factors = (
        triangle.withColumn("step", F.explode(F.sequence("delay", "age")))
        .groupBy("step")
        .agg(previously_reported_share.alias("share"))
        .agg(F.sort_array(F.collect_list(F.struct("step", "share"))))
    )
    remaining_factors = F.filter("steps", lambda factor: factor.step > F.col("age"))
    return (
        triangle.groupBy("month_start", "age")
        .agg(F.sum(births).alias("reported_births"))
        .withColumn("steps", step_factors.scalar())
        .withColumn(
            "completeness",
            F.aggregate(
                remaining_factors, F.lit(1.0), lambda acc, factor: acc * factor.share
            ),
        )
        .withColumn("estimated_births", F.try_divide("reported_births", "completeness"))
        .drop("age", "steps")
    )
