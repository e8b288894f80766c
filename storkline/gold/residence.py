"""Birth statistics by the mother's place of residence.

Births are pre-aggregated by free-text residence, so only the aggregates are labelled and joined to municipalities.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storkline.operators.places import (
    RESIDENCE_COLUMN,
    hospital_departments,
    with_residence,
)
from storkline.register import ADVANCED_MATERNAL_AGE, TEEN_AGE_THRESHOLD
from storkline.storage.scratch import stage

_BAND_YEARS = 5
_LAST_BAND_START = 50


def municipality_rates(births: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Compute birth counts and rates per 1,000 inhabitants for every municipality and year, filling gaps with zero.

    Births without a residence are grouped into one extra row per year, with a null municipality.
    """
    residence_counts = (
        births.filter(F.col("ano").isNotNull()).groupBy(RESIDENCE_COLUMN, "ano").count()
    )
    counts = stage(
        with_residence(residence_counts, municipalities)
        .groupBy("municipality_id", "ano")
        .agg(F.sum("count").alias("births"))
    )
    years = counts.agg(F.collect_set("ano")).scalar()
    rate = F.when(F.col("population") > 0, 1000 * F.col("births") / F.col("population"))
    return (
        municipalities.withColumn("ano", F.explode(years))
        .join(counts, ["municipality_id", "ano"], "full")
        .fillna({"births": 0})
        .select(
            "municipality_id",
            "ano",
            "municipality_name",
            "department",
            "births",
            rate.alias("births_per_1000"),
        )
    )


def maternal_age_bands(births: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Count births by five-year maternal age band, with each band's share of its department's yearly total."""
    age = F.col("edad_madre")
    age_from = (
        F.when(age >= _LAST_BAND_START, _LAST_BAND_START)
        .otherwise(age - age % _BAND_YEARS)
        .cast("int")
    )
    residence_counts = births.groupBy(
        RESIDENCE_COLUMN, "ano", age_from.alias("age_from")
    ).count()
    return (
        with_residence(residence_counts, municipalities)
        .groupBy("department", "ano", "age_from")
        .agg(F.sum("count").alias("births"))
        .withColumn(
            "share",
            F.col("births")
            / F.sum("births").over(Window.partitionBy("department", "ano")),
        )
    )


def teen_motherhood_ranking(
    births: DataFrame, municipalities: DataFrame, min_births: int = 20, top_n: int = 10
) -> DataFrame:
    """Return each year's `top_n` municipalities by share of teenage mothers, among those with at least `min_births`."""
    residence_counts = (
        births.dropna(subset=["ano", "edad_madre"])
        .groupBy(RESIDENCE_COLUMN, "ano")
        .agg(
            F.count("*").alias("births"),
            F.count_if(F.col("edad_madre") < TEEN_AGE_THRESHOLD).alias("teen_births"),
        )
    )
    rank_window = Window.partitionBy("ano").orderBy(
        F.desc("teen_share"), F.desc("births"), "municipality_id"
    )
    return (
        with_residence(residence_counts, municipalities)
        .dropna(subset="municipality_id")
        .groupBy("ano", "municipality_id", "municipality_name")
        .agg(F.sum("births").alias("births"), F.sum("teen_births").alias("teen_births"))
        .filter(F.col("births") >= min_births)
        .withColumn("teen_share", F.col("teen_births") / F.col("births"))
        .withColumn("rank_no", F.row_number().over(rank_window))
        .filter(F.col("rank_no") <= top_n)
        .select(
            "ano",
            "rank_no",
            "municipality_id",
            "municipality_name",
            "births",
            "teen_births",
            "teen_share",
        )
    )


def birth_flows(
    births: DataFrame, hospitals: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Count births by year, residence department and hospital department. Unknown departments are null."""
    hospital_lookup = hospital_departments(hospitals, municipalities).withColumnRenamed(
        "department", "hospital_department"
    )
    residence_window = Window.partitionBy("ano", "residence_department")
    return (
        with_residence(
            births.groupBy(RESIDENCE_COLUMN, "hospital_id", "ano").count(),
            municipalities,
        )
        .join(hospital_lookup, "hospital_id", "left")
        .groupBy(
            "ano",
            F.col("department").alias("residence_department"),
            "hospital_department",
        )
        .agg(F.sum("count").alias("births"))
        .withColumn(
            "share_of_residents",
            F.col("births") / F.sum("births").over(residence_window),
        )
    )


def public_counts(
    births: DataFrame, municipalities: DataFrame, min_births: int = 5
) -> DataFrame:
    """Count births by municipality, year and maternal age group, suppressing counts below `min_births`.

    A yearly total would narrow down its suppressed counts, often to a single value, so it is published only if
    none are suppressed. Each suppressed count can then be anything from 1 to `min_births` - 1.
    """
    age, count = F.col("edad_madre"), F.col("births")
    age_group = (
        F.when(age < TEEN_AGE_THRESHOLD, "teenage")
        .when(age < ADVANCED_MATERNAL_AGE, "middle")
        .when(age.isNotNull(), "older")
        .otherwise("unknown")
    )
    year_window = Window.partitionBy("municipality_id", "ano")
    total = F.when(
        F.min(count).over(year_window) >= min_births, F.sum(count).over(year_window)
    )
    return (
        with_residence(
            births.groupBy(
                RESIDENCE_COLUMN, "ano", age_group.alias("age_group")
            ).count(),
            municipalities,
        )
        .groupBy("municipality_id", "ano", "age_group")
        .agg(F.sum("count").alias("births"))
        .withColumns(
            {"births": F.when(count >= min_births, count), "year_births": total}
        )
    )
