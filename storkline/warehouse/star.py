"""Star schema for the birth register.

Dimension keys are deterministic and independent of load order, so they are stable across reloads and the facts
need no key lookups. Facts with an unknown location or date reference the dimension's 'unknown' member.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storkline.errors import IntegrityError
from storkline.functions.dates import birth_date
from storkline.functions.names import normalize_label
from storkline.operators.places import with_residence
from storkline.register import BIRTHS, CERTIFICATE, MEASURES
from storkline.storage.scratch import scratch_scope, stage
from storkline.storage.table import Table

FACT_TABLE = "fact_birth"
DIMENSION_KEYS = {
    "dim_hospital": "hospital_key",
    "dim_municipality": "municipality_key",
    "dim_date": "date_key",
    "dim_profile": "profile_key",
}
PROFILE_COLUMNS = BIRTHS.categoricals
UNKNOWN_MUNICIPALITY_KEY = -(2**63)
UNKNOWN_DATE_KEY = 0

_FACT_COLUMNS = (
    "row_id",
    CERTIFICATE,
    "ingest_date",
    *DIMENSION_KEYS.values(),
    *BIRTHS.integers,
    *MEASURES,
)


def _with_dimension_keys(births: DataFrame, municipalities: DataFrame) -> DataFrame:
    date_col = F.col("birth_date")
    attributes = {name: normalize_label(F.col(name)) for name in PROFILE_COLUMNS}
    attributes["birth_date"] = birth_date(F.col("fecha_nacimiento"))
    keys = {
        "hospital_key": F.col("hospital_id"),
        "municipality_key": F.coalesce(
            "municipality_id", F.lit(UNKNOWN_MUNICIPALITY_KEY)
        ),
        "date_key": F.coalesce(
            F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.day(date_col),
            F.lit(UNKNOWN_DATE_KEY),
        ),
        "profile_key": F.xxhash64(F.array_join(F.array(*PROFILE_COLUMNS), "|", "")),
    }
    enriched = with_residence(births.withColumns(attributes), municipalities)
    return enriched.withColumns(keys).select(*_FACT_COLUMNS, *attributes)


def _build_dimensions(
    keyed_births: DataFrame, hospitals: DataFrame, municipalities: DataFrame
) -> dict[str, DataFrame]:
    def with_inferred_members(
        reference: DataFrame, id_column: str, key: str
    ) -> DataFrame:
        return reference.withColumnRenamed(id_column, key).join(
            keyed_births.select(key).distinct(), key, "full"
        )

    date_parts = {
        "year": F.year,
        "quarter": F.quarter,
        "month": F.month,
        "weekday": F.weekday,
    }
    dates = keyed_births.select("date_key", "birth_date").distinct()
    return {
        "dim_hospital": with_inferred_members(hospitals, "hospital_id", "hospital_key"),
        "dim_municipality": with_inferred_members(
            municipalities, "municipality_id", "municipality_key"
        ),
        "dim_date": dates.withColumns(
            {name: part("birth_date") for name, part in date_parts.items()}
        ),
        "dim_profile": keyed_births.select("profile_key", *PROFILE_COLUMNS).distinct(),
    }


def check_keys(facts: DataFrame, dimensions: dict[str, DataFrame]) -> None:
    """Raise `IntegrityError` if a dimension key is duplicated or a fact's foreign key has no dimension row."""
    keys = list(DIMENSION_KEYS.values())
    fact_keys = facts.unpivot([], keys, "key", "value").withColumn("members", F.lit(0))
    dim_keys = [
        dimensions[name].select(F.lit(key), key, F.lit(1))
        for name, key in DIMENSION_KEYS.items()
    ]
    member_counts = (
        reduce(DataFrame.union, dim_keys, fact_keys)
        .groupBy("key", "value")
        .agg(F.sum("members").alias("members"))
    )
    if violation := member_counts.filter("members != 1").first():
        raise IntegrityError(
            f"{violation.key} {violation.value} has {violation.members} dimension rows"
        )


@scratch_scope()
def publish_star(
    births: DataFrame, hospitals: DataFrame, municipalities: DataFrame, star_path: str
) -> None:
    """Write the dimension and fact tables, validate their keys, then commit them with the fact table last.

    Dimension rows from previous loads are retained, so referential integrity holds for readers at all times.
    """
    tables = {
        name: Table(births.sparkSession, f"{star_path}/{name}")
        for name in (*DIMENSION_KEYS, FACT_TABLE)
    }
    keyed_births = stage(_with_dimension_keys(births, municipalities))
    write_results = {}
    for name, dimension in _build_dimensions(
        keyed_births, hospitals, municipalities
    ).items():
        if tables[name].exists():
            dimension = dimension.unionByName(
                tables[name].read().join(dimension, DIMENSION_KEYS[name], "left_anti")
            )
        write_results[name] = tables[name].write(dimension)
    write_results[FACT_TABLE] = tables[FACT_TABLE].write(
        keyed_births.select(*_FACT_COLUMNS)
    )

    check_keys(
        write_results[FACT_TABLE].rows,
        {name: write_results[name].rows for name in DIMENSION_KEYS},
    )
    for name, write_result in write_results.items():
        tables[name].commit(write_result)


def read_star(spark: SparkSession, star_path: str) -> DataFrame:
    """Read the fact table joined to all of its dimensions."""
    facts = Table(spark, f"{star_path}/{FACT_TABLE}").read()
    for name, key in DIMENSION_KEYS.items():
        facts = facts.join(Table(spark, f"{star_path}/{name}").read(), key)
    return facts
