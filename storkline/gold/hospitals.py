"""Statistics per hospital: yearly indicators and monthly time series."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storkline.functions.dates import birth_date
from storkline.functions.names import normalize_label
from storkline.register import (
    LOW_WEIGHT_THRESHOLD_GRAMS,
    PRETERM_THRESHOLD_WEEKS,
    plausible_or_null,
)


def _count_births_if(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("count")).otherwise(0))


def _birth_share(condition: Column) -> Column:
    """Return the share of births that match the condition, excluding those where it is null."""
    return F.try_divide(
        _count_births_if(condition), _count_births_if(condition.isNotNull())
    )


def yearly_indicators(births: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Compute low-weight, preterm, caesarean and physician-certified shares and the sex ratio per hospital and year.

    Births are pre-aggregated by raw label, so label normalization only runs on the aggregated rows.
    """
    labels = {
        name: normalize_label(F.col(name))
        for name in ("sexo", "tipo_parto", "profesion_certificador")
    }
    low_weight = (plausible_or_null("peso_gramos") < LOW_WEIGHT_THRESHOLD_GRAMS).alias(
        "low_weight"
    )
    preterm = (plausible_or_null("semanas_gestacion") < PRETERM_THRESHOLD_WEEKS).alias(
        "preterm"
    )
    boys = _count_births_if(F.col("sexo") == "masculino")
    girls = _count_births_if(F.col("sexo") == "femenino")
    metrics = {
        "births": F.sum("count"),
        "low_weight_share": _birth_share(F.col("low_weight")),
        "preterm_share": _birth_share(F.col("preterm")),
        "caesarean_share": _birth_share(F.col("tipo_parto") == "cesarea"),
        "physician_share": _birth_share(F.col("profesion_certificador") == "medico"),
        "boys_per_100_girls": F.try_divide(100 * boys, girls),
    }
    return (
        births.groupBy("hospital_id", "ano", low_weight, preterm, *labels)
        .count()
        .withColumns(labels)
        .groupBy("hospital_id", "ano")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        .join(hospitals, "hospital_id", "left")
        .select("hospital_id", "ano", "hospital_name", *metrics)
    )


def monthly_trend(births: DataFrame) -> DataFrame:
    """Return gap-filled monthly births per hospital, with year-to-date, trailing 12-month and year-on-year metrics."""
    month = F.col("month_start")
    count = F.col("births")
    hospital_window = Window.partitionBy("hospital_id").orderBy(month)
    monthly_counts = (
        births.select(
            "hospital_id",
            F.trunc(birth_date(F.col("fecha_nacimiento")), "month").alias(
                "month_start"
            ),
        )
        .groupBy("hospital_id", month)
        .agg(F.count(month).alias("births"))
        .filter(count > 0)
    )
    # Fill gaps by generating zero-count rows between each month with births and the next.
    series = (
        monthly_counts.withColumn(
            "until",
            F.coalesce(F.add_months(F.lead(month).over(hospital_window), -1), month),
        )
        .withColumn("months", F.sequence(month, "until", F.expr("INTERVAL 1 MONTH")))
        .select(
            "hospital_id",
            count,
            F.posexplode("months").alias("months_later", "month_start"),
        )
        .select(
            "hospital_id",
            month,
            F.when(F.col("months_later") == 0, count).otherwise(0).alias("births"),
        )
    )
    ytd_window = Window.partitionBy("hospital_id", F.year(month)).orderBy(month)
    has_12_months = F.row_number().over(hospital_window) >= 12
    return series.withColumns(
        {
            "year_to_date": F.sum(count).over(ytd_window),
            "trailing_12": F.when(
                has_12_months, F.sum(count).over(hospital_window.rowsBetween(-11, 0))
            ),
            "year_on_year": F.try_divide(count, F.lag(count, 12).over(hospital_window)),
        }
    )
