"""Record-level birth data for external analysts, with locations generalized for k-anonymity."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storkline.errors import IntegrityError
from storkline.functions.names import normalize_label
from storkline.operators.places import with_residence
from storkline.storage.scratch import scratch_scope, stage
from storkline.storage.table import Table

logger = logging.getLogger(__name__)

QUASI_IDENTIFIERS = ("ano", "sexo", "age_from")
_LOCATION_COLUMNS = ("place_level", "municipality_id", "department")
_DETAIL_COLUMNS = ("tipo_parto", "peso_gramos", "semanas_gestacion")
_BAND_YEARS = 5


def _generalize_locations(cells: DataFrame, min_births: int) -> DataFrame:
    """Assign each cell the finest location level shared by at least `min_births` unassigned births, or 'withheld'."""
    level = F.col("place_level")
    cells = cells.withColumn("place_level", F.lit("withheld"))
    location_keys = {
        "municipality": F.col("municipality_id"),
        "department": F.col("department"),
        "none": F.lit(""),
    }
    for name, key in location_keys.items():
        n_pending = F.sum(F.when(level == "withheld", F.col("count"))).over(
            Window.partitionBy(*QUASI_IDENTIFIERS, key)
        )
        meets_threshold = (
            (level == "withheld") & key.isNotNull() & (n_pending >= min_births)
        )
        cells = cells.withColumn(
            "place_level", F.when(meets_threshold, name).otherwise(level)
        )
    return cells.withColumns(
        {
            "municipality_id": F.when(
                level == "municipality", F.col("municipality_id")
            ),
            "department": F.when(
                level.isin("municipality", "department"), F.col("department")
            ),
        }
    )


@scratch_scope()
def release_microdata(
    births: DataFrame, municipalities: DataFrame, path: str, min_births: int = 5
) -> Table:
    """Publish de-identified births such that at least `min_births` share each year, sex, age band and location.

    Location is generalized from municipality to department to none; groups that are still too small are suppressed.
    Generalization runs on aggregated counts, and group sizes are validated before the write. The table's notes
    record how many births were released at each level and how many were suppressed.
    """
    age_from = (F.col("edad_madre") - F.col("edad_madre") % _BAND_YEARS).alias(
        "age_from"
    )
    cell = F.struct(
        "municipality_id",
        "department",
        "ano",
        normalize_label(F.col("sexo")).alias("sexo"),
        age_from,
    )
    enriched = with_residence(births, municipalities).withColumn(
        "tipo_parto", normalize_label(F.col("tipo_parto"))
    )
    records = stage(enriched.select(cell.alias("cell"), *_DETAIL_COLUMNS))
    cells = stage(
        _generalize_locations(
            records.groupBy("cell").count().select("*", "cell.*"), min_births
        )
    )

    groups = cells.groupBy(*_LOCATION_COLUMNS, *QUASI_IDENTIFIERS).agg(
        F.sum("count").alias("births")
    )
    report = dict.fromkeys(("municipality", "department", "none", "withheld"), 0)
    for level, total, min_group_size in (
        groups.groupBy("place_level").agg(F.sum("births"), F.min("births")).collect()
    ):
        if level != "withheld" and min_group_size < min_births:
            raise IntegrityError(
                f"a group of {min_group_size} births would be released by {level}"
            )
        report[level] = total
    logger.info("births by level of place: %s", report)

    table = Table(births.sparkSession, path)
    released = records.join(cells.filter("place_level != 'withheld'"), "cell")
    # Sort by the released columns so that row order leaks nothing about certificates or source deliveries.
    columns = [*_LOCATION_COLUMNS, *QUASI_IDENTIFIERS, *_DETAIL_COLUMNS]
    table.publish(
        released.select(*columns).sortWithinPartitions(*columns), notes=report
    )
    return table
