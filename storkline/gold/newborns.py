"""Newborn statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storkline.functions.names import normalize_label
from storkline.operators.histograms import histogram, value_at_rank
from storkline.register import plausible_or_null

WEIGHT_PERCENTILES = (10, 50, 90)


def weight_for_gestation(births: DataFrame) -> DataFrame:
    """Compute exact birth weight percentiles in whole grams, by sex and completed week of gestation.

    A newborn below the 10th percentile is considered small for gestational age. Implausible values are excluded.
    """
    grams, week = (
        F.floor(plausible_or_null(name)).cast("int")
        for name in ("peso_gramos", "semanas_gestacion")
    )
    weights = births.select(
        normalize_label(F.col("sexo")).alias("sexo"),
        week.alias("week"),
        grams.alias("grams"),
    )
    percentiles = [
        value_at_rank(pct * F.col("total") / 100).alias(f"p{pct}_grams")
        for pct in WEIGHT_PERCENTILES
    ]
    return (
        histogram(
            weights.dropna(subset=["week", "grams"]), ["sexo", "week"], F.col("grams")
        )
        .groupBy("sexo", "week")
        .agg(F.sum("rows").alias("births"), *percentiles)
    )
