"""Forecast monthly births per department as level x trend x seasonality.

Trend and seasonality estimates are noisy for small departments, so both are shrunk toward the national
estimates. Departments with fewer births get more shrinkage.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storkline.functions.dates import birth_date
from storkline.models.features import HOLDOUT_START_DATE
from storkline.operators.places import RESIDENCE_COLUMN, with_residence

# Prior strength: at this many historical births, the department and national estimates have equal weight.
_TREND_PRIOR_BIRTHS = 5_000
_SEASONAL_PRIOR_BIRTHS = 20_000


def monthly_births(births: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Count births by department of residence and month of birth."""
    month_start = F.trunc(birth_date(F.col("fecha_nacimiento")), "month").alias(
        "month_start"
    )
    residence_counts = with_residence(
        births.groupBy(RESIDENCE_COLUMN, month_start).count(), municipalities
    )
    return residence_counts.groupBy("department", "month_start").agg(
        F.sum("count").alias("births")
    )


def _build_monthly_series(
    births: DataFrame, municipalities: DataFrame, start: date, months: int, years: int
) -> DataFrame:
    """Build a zero-filled monthly series per department. `step` is the month offset from `start`, negative for history.

    `past` and `country_past` are the department and national training counts; both are 0 from `start` onward.
    """
    step = F.col("step")
    training_births = F.when(step < 0, F.col("births")).otherwise(0)
    return (
        municipalities.select("department")
        .distinct()
        .withColumn(
            "step", F.explode(F.sequence(F.lit(-12 * years), F.lit(months - 1)))
        )
        .withColumn("month_start", F.add_months(F.lit(start.replace(day=1)), step))
        .join(
            monthly_births(births, municipalities),
            ["department", "month_start"],
            "left",
        )
        .fillna({"births": 0})
        .withColumns(
            {
                "past": training_births,
                "country_past": F.sum(training_births).over(Window.partitionBy(step)),
            }
        )
    )


def _shrink_to_national_rate(
    window: Window, weight: Column, prior_births: int
) -> Column:
    """Return weighted births over `window` divided by the department's total, shrunk toward the national rate."""
    by_department = Window.partitionBy("department")
    department_births = F.col("past")
    national_births = F.col("country_past")
    national_rate = F.try_divide(
        F.sum(national_births * weight).over(window),
        F.sum(national_births).over(by_department),
    )
    weighted_sum = (
        F.sum(department_births * weight).over(window) + prior_births * national_rate
    )
    return weighted_sum / (F.sum(department_births).over(by_department) + prior_births)


def forecast_births(
    births: DataFrame,
    municipalities: DataFrame,
    start: date = HOLDOUT_START_DATE,
    months: int = 6,
    years: int = 3,
) -> DataFrame:
    """Forecast `months` months from `start`, training only on the preceding `years` full years.

    Each row also includes the actual count and the count from a year earlier, which is the seasonal naive baseline.
    """
    step = F.col("step")
    trend = F.col("trend")
    by_department = Window.partitionBy("department")
    # Years are centred on the middle of the training period. Under constant growth, the birth-weighted
    # mean year is the growth rate times the variance of the years.
    year = F.floor(step / 12) + (years + 1) / 2
    year_variance = (years**2 - 1) / 12
    growth = _shrink_to_national_rate(by_department, year, _TREND_PRIOR_BIRTHS) / (
        year_variance or 1
    )
    seasonal_share = _shrink_to_national_rate(
        Window.partitionBy("department", F.pmod(step, 12)),
        F.lit(1),
        _SEASONAL_PRIOR_BIRTHS,
    )
    yearly_births = (
        F.sum("past").over(by_department)
        * 12
        * trend
        / F.sum(F.when(step < 0, trend)).over(by_department)
    )
    return (
        _build_monthly_series(births, municipalities, start, months, years)
        .withColumn("trend", F.exp(growth * year))
        .withColumn("forecast", F.coalesce(yearly_births * seasonal_share, F.lit(0.0)))
        .withColumn(
            "year_before", F.lag("births", 12).over(by_department.orderBy(step))
        )
        .filter(step >= 0)
        .select(
            "department",
            "month_start",
            F.col("births").alias("actual_births"),
            "year_before",
            "forecast",
        )
    )
