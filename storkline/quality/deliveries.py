"""Regularity, completeness and timeliness checks for hospital data deliveries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storkline.functions.dates import birth_date
from storkline.operators.calendar import ingest_calendar
from storkline.operators.conform import conform
from storkline.operators.histograms import histogram, value_at_rank
from storkline.operators.skew import top_n_per_key
from storkline.operators.versions import filter_certified, first_versions


def find_delivery_gaps(extracts: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Find each range of consecutive ingest dates on which a known hospital delivered no extract.

    Gaps are derived from consecutive deliveries, which avoids a cross join of hospitals and dates. Each
    hospital gets a sentinel delivery before the first date so that leading gaps are detected.
    """
    calendar = ingest_calendar(extracts)
    date_count = extracts.agg(F.count_distinct("ingest_date")).scalar()
    deliveries = (
        extracts.select("hospital_id", "ingest_date")
        .distinct()
        .join(hospitals.select("hospital_id"), "hospital_id")
        .join(calendar, "ingest_date")
        .select("hospital_id", "date_no")
        .union(hospitals.select("hospital_id", F.lit(0)))
    )
    next_date_no = F.lead("date_no").over(
        Window.partitionBy("hospital_id").orderBy("date_no")
    )
    gaps = deliveries.select(
        "hospital_id",
        (F.col("date_no") + 1).alias("first_no"),
        F.coalesce(next_date_no - 1, date_count).alias("last_no"),
        next_date_no.isNull().alias("ongoing"),
    ).filter("first_no <= last_no")
    dates_missed = (F.col("last_no") - F.col("first_no") + 1).alias("dates_missed")
    return (
        gaps.join(calendar.toDF("first_missed", "first_no"), "first_no")
        .join(calendar.toDF("last_missed", "last_no"), "last_no")
        .select("hospital_id", "first_missed", "last_missed", dates_missed, "ongoing")
    )


def reconcile_counts(extracts: DataFrame, loaded_df: DataFrame) -> DataFrame:
    """Reconcile each extract's declared row count with its loaded row count."""
    loaded_counts = loaded_df.groupBy("extract_id").agg(
        F.count("*").alias("loaded_rows")
    )
    declared_counts = extracts.select(
        "extract_id", "declared_rows", F.lit(True).alias("announced")
    )
    difference = F.when(
        F.col("declared_rows") >= 0, F.col("loaded_rows") - F.col("declared_rows")
    )
    status = (
        F.when(F.col("announced").isNull(), "unknown_extract")
        .when(difference.isNull(), "undeclared")
        .when(difference < 0, "short")
        .when(difference > 0, "excess")
        .otherwise("balanced")
    )
    return (
        declared_counts.join(loaded_counts, "extract_id", "full")
        .fillna({"loaded_rows": 0})
        .withColumns({"difference": difference, "status": status})
        .drop("announced")
    )


def first_report_delays(raw_df: DataFrame, late_after_days: int = 45) -> DataFrame:
    """Compute the exact median, 90th percentile and maximum days from birth to first report, per hospital."""
    delay = F.datediff("ingest_date", birth_date(F.col("fecha_nacimiento")))
    delays = (
        first_versions(filter_certified(conform(raw_df)))
        .select("hospital_id", delay.alias("days"))
        .filter("days >= 0")
    )
    total = F.col("total")
    return (
        histogram(delays, ["hospital_id"], F.col("days"))
        .groupBy("hospital_id")
        .agg(
            F.sum("rows").alias("births"),
            value_at_rank(total / 2).alias("median_days"),
            value_at_rank(9 * total / 10).alias("p90_days"),
            F.max("value").alias("max_days"),
            F.sum(
                F.when(F.col("value") > late_after_days, F.col("rows")).otherwise(0)
            ).alias("late_births"),
        )
    )


def stratified_sample(df: DataFrame, sample_size: int = 50, seed: int = 0) -> DataFrame:
    """Sample up to `sample_size` rows per hospital and add each row's sampling weight.

    Rows are selected by a seeded hash of `row_id`, so the sample is independent of row order, partitioning and retries.
    """
    ids = df.select("row_id", "hospital_id")
    sample_df = top_n_per_key(
        ids, ["hospital_id"], [F.xxhash64(F.lit(seed), "row_id"), "row_id"], sample_size
    )
    stratum_sizes = ids.groupBy("hospital_id").agg(F.count("*").alias("hospital_rows"))
    weight = F.col("hospital_rows") / F.least("hospital_rows", F.lit(sample_size))
    return sample_df.join(stratum_sizes, "hospital_id").select(
        *ids.columns, "hospital_rows", weight.alias("weight")
    )
