"""Queries that compute gold-layer birth statistics."""

from pyspark.sql import DataFrame, SparkSession

from storkline.gold import counts, hospitals, newborns, parents, residence
from storkline.gold.births import read_births
from storkline.gold.microdata import release_microdata
from storkline.jobs.ingest import ingest
from storkline.sources.tables import read_table, table_path
from storkline.storage.scratch import scratch_folder
from storkline.storage.table import Table


def _publish_to_scratch(gold: DataFrame) -> DataFrame:
    return Table(gold.sparkSession, scratch_folder(gold.sparkSession)).publish(gold)


def raw_to_gold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ingest dates that pass validation, then count their births by year, period and sex, with subtotals."""
    raw_path = table_path(data_dir, "birth_rows")
    gold, _ = counts.raw_to_gold(
        spark, raw_path, scratch_folder(spark), scratch_folder(spark)
    )
    return gold


def source_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the requested workbooks through raw, silver and gold, and return birth counts by year, period and sex."""
    requests = read_table(spark, data_dir, "run_requests")
    workbooks = read_table(spark, data_dir, "workbooks")
    raw_path, silver_path, gold_path = (scratch_folder(spark) for _ in range(3))
    ingest(requests, workbooks, raw_path, silver_path)
    return counts.publish_counts(spark, silver_path, gold_path)


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored birth counts with all ingest dates and return the revision log."""
    _, revisions = counts.refresh_counts(
        read_table(spark, data_dir, "birth_rows"), scratch_folder(spark)
    )
    return revisions


def gold_municipality_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute birth counts and crude birth rates per municipality of residence and year."""
    municipalities = read_table(spark, data_dir, "municipalities")
    return _publish_to_scratch(
        residence.municipality_rates(read_births(spark, data_dir), municipalities)
    )


def gold_maternal_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count births by five-year maternal age band, department and year."""
    municipalities = read_table(spark, data_dir, "municipalities")
    return _publish_to_scratch(
        residence.maternal_age_bands(read_births(spark, data_dir), municipalities)
    )


def gold_teen_motherhood_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten municipalities per year by share of mothers under twenty."""
    municipalities = read_table(spark, data_dir, "municipalities")
    return residence.teen_motherhood_ranking(
        read_births(spark, data_dir), municipalities
    )


def gold_birth_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count births by the mother's department of residence and the department where she gave birth."""
    lookup_tables = read_table(spark, data_dir, "hospitals"), read_table(
        spark, data_dir, "municipalities"
    )
    return residence.birth_flows(read_births(spark, data_dir), *lookup_tables)


def gold_public_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count births per municipality, year and age group, suppressing small counts that could identify a mother."""
    return residence.public_counts(
        read_births(spark, data_dir), read_table(spark, data_dir, "municipalities")
    )


def gold_weight_for_gestation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a growth chart from the register: birth weight percentiles by sex and gestational week."""
    return newborns.weight_for_gestation(read_births(spark, data_dir))


def gold_parental_age_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the parental age gap and how often the father's age is missing, by maternal age."""
    return parents.parental_age_gap(read_births(spark, data_dir))


def gold_parent_education_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate maternal and paternal education levels, with observed and expected frequencies."""
    return parents.education_matrix(read_births(spark, data_dir))


def gold_birth_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each mother's deliveries in order, with multiple births and birth intervals."""
    return parents.birth_intervals(read_births(spark, data_dir))


def gold_hospital_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly indicators for each hospital."""
    hospital_lookup = read_table(spark, data_dir, "hospitals")
    return _publish_to_scratch(
        hospitals.yearly_indicators(read_births(spark, data_dir), hospital_lookup)
    )


def gold_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled monthly time series of births for each hospital."""
    return _publish_to_scratch(hospitals.monthly_trend(read_births(spark, data_dir)))


def research_microdata_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release de-identified birth records, generalising location to reach k-anonymity with k = 5."""
    municipalities = read_table(spark, data_dir, "municipalities")
    return release_microdata(
        read_births(spark, data_dir), municipalities, scratch_folder(spark)
    ).read()
