"""Birth counts by year and reporting period: rebuilt from silver, or updated incrementally with a revision log."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storkline.functions.names import normalize_label
from storkline.gold.births import get_current_births
from storkline.jobs.silver_rows import backfill
from storkline.operators.conform import filter_in_range
from storkline.operators.versions import last_versions
from storkline.register import CERTIFICATE
from storkline.storage.commits import COMMIT_ID
from storkline.storage.table import Table, partition_values

PERIOD = ["ano", "periodo_de_reporte"]


def counts_with_subtotals(births: DataFrame) -> DataFrame:
    """Count births by year, period and sex, with subtotals. `grain` distinguishes subtotals from null keys."""
    grain = (
        F.when(F.grouping("ano") == 1, "total")
        .when(F.grouping("periodo_de_reporte") == 1, "year")
        .when(F.grouping("sexo") == 1, "period")
        .otherwise("sex")
    )
    return (
        births.groupBy(*PERIOD, "sexo")
        .count()
        .withColumn("sexo", normalize_label(F.col("sexo")))
        .rollup(*PERIOD, "sexo")
        .agg(grain.alias("grain"), F.sum("count").alias("births"))
        .select("grain", *PERIOD, "sexo", "births")
    )


def publish_counts(spark: SparkSession, silver_path: str, gold_path: str) -> DataFrame:
    """Count the births committed to silver and overwrite the gold table with the result."""
    births = get_current_births(Table.open(spark, silver_path))
    return Table(spark, gold_path).publish(counts_with_subtotals(births))


def raw_to_gold(
    spark: SparkSession, raw_path: str, silver_path: str, gold_path: str
) -> tuple[DataFrame, DataFrame]:
    """Backfill silver, then publish its counts. Return the counts and the validation results."""
    validation_results = backfill(spark, raw_path, silver_path)
    return publish_counts(spark, silver_path, gold_path), validation_results


def _compute_count_deltas(placements: DataFrame) -> DataFrame:
    """Sum count deltas by ingest date and period: +1 for a birth's new period and -1 for its previous one."""
    birth_window = Window.partitionBy(CERTIFICATE, "uncertified_row_id").orderBy(
        "ingest_date"
    )
    increment = F.struct(*PERIOD, F.lit(1).alias("step"))
    decrement = F.lag(F.struct(*PERIOD, F.lit(-1).alias("step"))).over(birth_window)
    return (
        placements.withColumn("moves", F.array(increment, decrement))
        .select("ingest_date", F.inline("moves"))
        .filter(F.col("step").isNotNull())
        .groupBy("ingest_date", *PERIOD)
        .agg(F.sum("step").alias("births_change"))
        .filter("births_change != 0")
    )


def refresh_counts(raw: DataFrame, gold_path: str) -> tuple[DataFrame, DataFrame]:
    """Incrementally update the stored counts with the ingest dates in `raw`. Return the counts and revision log.

    `<gold>/placements` stores the period assigned to each birth on each ingest date. Deltas are recomputed only
    for births seen since the earliest date not yet reflected in the log, and older revisions are left unchanged.
    Dates can therefore be replayed or arrive out of order, and the next run completes an interrupted one.
    """
    spark = raw.sparkSession
    placements = Table(spark, f"{gold_path}/placements", "ingest_date")
    revisions = Table(spark, f"{gold_path}/revisions")
    counts = Table(spark, f"{gold_path}/counts")

    fallback_id = F.when(F.col(CERTIFICATE).isNull(), F.col("row_id")).alias(
        "uncertified_row_id"
    )
    latest = last_versions(filter_in_range(raw), "ingest_date").select(
        CERTIFICATE, fallback_id, "ingest_date", *PERIOD
    )
    placements.publish(latest, raw.select("ingest_date").distinct())

    history = placements.read()
    if revisions.exists():
        unprocessed_commits = placements.log().filter(
            F.col(COMMIT_ID) > revisions.notes()["placements"]
        )
        start_date = min(partition_values(unprocessed_commits), default=None)
        if start_date is None:
            return counts.read(), revisions.read()
        is_recent = F.col("ingest_date") >= start_date
        prior_versions = history.filter(~is_recent).join(
            history.filter(is_recent), CERTIFICATE, "left_semi"
        )
        deltas = _compute_count_deltas(
            history.filter(is_recent).unionByName(prior_versions)
        ).filter(is_recent)
        deltas = deltas.unionByName(revisions.read().filter(~is_recent).drop("births"))
    else:
        deltas = _compute_count_deltas(history)

    running_total = F.sum("births_change").over(
        Window.partitionBy(*PERIOD).orderBy("ingest_date")
    )
    high_water_mark = {"placements": placements.commits.last_id()}
    revision_log = revisions.publish(
        deltas.withColumn("births", running_total), notes=high_water_mark
    )
    totals = (
        revision_log.groupBy(*PERIOD)
        .agg(F.sum("births_change").alias("births"))
        .filter("births > 0")
    )
    return counts.publish(totals), revision_log
