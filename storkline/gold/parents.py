"""Parent statistics: age gaps, education levels and intervals between a mother's deliveries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storkline.functions.dates import birth_date
from storkline.functions.names import normalize_label
from storkline.operators.histograms import histogram, value_at_rank
from storkline.register import plausible_or_null
from storkline.storage.scratch import stage


def parental_age_gap(births: DataFrame) -> DataFrame:
    """Compute the mean, standard deviation and exact median of the age gap (father minus mother) by maternal age."""
    gap = F.col("value")
    row_count = F.col("rows")
    non_null_count = F.col("total")
    gaps = histogram(
        births.dropna(subset="edad_madre"),
        ["edad_madre"],
        plausible_or_null("edad_padre") - F.col("edad_madre"),
    )
    sum_of_squares = F.sum(row_count * (gap - F.col("mean")) ** 2)
    return (
        gaps.withColumn(
            "mean",
            F.sum(gap * row_count).over(Window.partitionBy("edad_madre"))
            / non_null_count,
        )
        .groupBy("edad_madre")
        .agg(
            F.sum(row_count).alias("births"),
            F.sum(F.when(gap.isNull(), row_count).otherwise(0)).alias("father_unknown"),
            F.max("mean").alias("mean_gap"),
            F.sqrt(F.try_divide(sum_of_squares, F.max(non_null_count) - 1)).alias(
                "stddev_gap"
            ),
            (
                (
                    value_at_rank(non_null_count / 2)
                    + value_at_rank((non_null_count + 1) / 2)
                )
                / 2
            ).alias("median_gap"),
        )
    )


def education_pairs(births: DataFrame, *group_cols: str) -> DataFrame:
    """Count births by both parents' normalized education labels, `mother_level` and `father_level`."""
    mother = F.col("nivel_educativo_madre")
    father = F.col("nivel_educativo_padre")
    return (
        births.groupBy(*group_cols, mother, father)
        .count()
        .groupBy(
            *group_cols,
            normalize_label(mother).alias("mother_level"),
            normalize_label(father).alias("father_level"),
        )
        .agg(F.sum("count").alias("births"))
    )


def education_matrix(births: DataFrame) -> DataFrame:
    """Count births by both parents' education levels, along with the expected counts under independence.

    Labels are free text and may have high cardinality, so marginal totals use aggregations instead of windows.
    """
    pairs = stage(education_pairs(births))
    mother_totals = pairs.groupBy(F.col("mother_level").alias("mother")).agg(
        F.sum("births").alias("of_mother")
    )
    father_totals = pairs.groupBy(F.col("father_level").alias("father")).agg(
        F.sum("births").alias("of_father")
    )
    total = pairs.agg(F.sum("births")).scalar()
    return (
        pairs.join(mother_totals, F.col("mother_level").eqNullSafe(F.col("mother")))
        .join(father_totals, F.col("father_level").eqNullSafe(F.col("father")))
        .select(
            *pairs.columns,
            (F.col("births") / F.col("of_mother")).alias("share_of_mother_level"),
            (F.col("of_mother").cast("double") * F.col("of_father") / total).alias(
                "expected_births"
            ),
        )
    )


def birth_intervals(births: DataFrame) -> DataFrame:
    """Number each mother's deliveries by date, with the baby count and the days since the previous delivery.

    Births are pre-aggregated by day to limit skew: even a placeholder ID shared by many rows sorts one row per day.
    """
    mother_window = Window.partitionBy("id_madre").orderBy("birth_date")
    return (
        births.select(
            "id_madre", birth_date(F.col("fecha_nacimiento")).alias("birth_date")
        )
        .groupBy("id_madre", "birth_date")
        .agg(F.count("birth_date").alias("babies"))
        .filter("id_madre IS NOT NULL AND babies > 0")
        .withColumn("delivery_no", F.row_number().over(mother_window))
        .withColumn(
            "days_since_previous",
            F.datediff("birth_date", F.lag("birth_date").over(mother_window)),
        )
    )
