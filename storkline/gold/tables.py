"""Publish all birth statistics from committed silver data."""

from pyspark.sql import DataFrame

from storkline.gold.births import get_current_births
from storkline.gold.counts import counts_with_subtotals
from storkline.gold.hospitals import monthly_trend, yearly_indicators
from storkline.gold.newborns import weight_for_gestation
from storkline.gold.parents import birth_intervals, education_matrix, parental_age_gap
from storkline.gold.residence import (
    birth_flows,
    maternal_age_bands,
    municipality_rates,
    public_counts,
    teen_motherhood_ranking,
)
from storkline.storage.scratch import scratch_scope, stage
from storkline.storage.table import Table


@scratch_scope()
def publish_statistics(
    silver: Table, hospitals: DataFrame, municipalities: DataFrame, gold_path: str
) -> list[str]:
    """Overwrite every statistics table under `gold_path` and return the table names.

    Computing the current births is the only large shuffle, so it is done once for all tables. Each table records
    its source silver commit in its metadata.
    """
    lineage = {"silver_commit": silver.commits.last_id()}
    births = stage(get_current_births(silver))
    statistics = {
        "counts": counts_with_subtotals(births),
        "municipality_rates": municipality_rates(births, municipalities),
        "maternal_age_bands": maternal_age_bands(births, municipalities),
        "teen_motherhood_top": teen_motherhood_ranking(births, municipalities),
        "birth_flows": birth_flows(births, hospitals, municipalities),
        "public_counts": public_counts(births, municipalities),
        "weight_for_gestation": weight_for_gestation(births),
        "parental_age_gap": parental_age_gap(births),
        "parent_education_matrix": education_matrix(births),
        "birth_intervals": birth_intervals(births),
        "hospital_indicators": yearly_indicators(births, hospitals),
        "monthly_trend": monthly_trend(births),
    }
    for name, df in statistics.items():
        Table(silver.spark, f"{gold_path}/{name}").publish(df, notes=lineage)
    return list(statistics)
