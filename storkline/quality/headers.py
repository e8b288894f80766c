"""Schema checks on extract headers that do not require reading any data rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storkline.contract import Contract
from storkline.functions.names import (
    missing_names,
    column_names,
    is_placeholder,
    drop_placeholder_names,
)
from storkline.operators.skew import with_previous
from storkline.register import BIRTHS

_NAMES_COLUMN = "names"


def with_column_names(extracts: DataFrame) -> DataFrame:
    """Add a `names` array of normalised column names, treating a null header row as empty."""
    return extracts.withColumn(
        _NAMES_COLUMN, column_names(F.coalesce("headers", F.array()))
    )


def header_names(extracts: DataFrame) -> DataFrame:
    """Return one row per header with its column name, flagging placeholders and duplicate names."""
    duplicate_names = F.filter(
        "sorted", lambda name, index: name == F.get("sorted", index + 1)
    )
    name = F.col("column_name")
    return (
        with_column_names(extracts)
        .withColumn(
            "sorted", F.sort_array(drop_placeholder_names(F.col(_NAMES_COLUMN)))
        )
        .withColumn("repeated", duplicate_names)
        .select(
            "extract_id",
            "headers",
            "repeated",
            F.posexplode(_NAMES_COLUMN).alias("column_no", "column_name"),
        )
        .select(
            "extract_id",
            "column_no",
            F.get("headers", "column_no").alias("header"),
            name,
            is_placeholder(name).alias("is_placeholder"),
            F.array_contains("repeated", name).alias("collides"),
        )
    )


def missing_columns(extracts: DataFrame, contract: Contract = BIRTHS) -> DataFrame:
    """Return one row per extract listing its missing required and optional columns."""
    return (
        with_column_names(extracts)
        .select(
            "extract_id",
            missing_names(contract.required, F.col(_NAMES_COLUMN)).alias(
                "missing_required"
            ),
            missing_names(contract.optional, F.col(_NAMES_COLUMN)).alias(
                "missing_optional"
            ),
        )
        .withColumn("passed", F.array_size("missing_required") == 0)
    )


def suggest_repairs(
    extracts: DataFrame, max_distance: int = 3, contract: Contract = BIRTHS
) -> DataFrame:
    """Match each missing required column to the closest unrecognised header within `max_distance` edits, if any."""

    def build_candidate(name: Column, column_no: Column) -> Column:
        is_unrecognised = ~is_placeholder(name) & ~name.isin("", *contract.columns)
        distance = F.levenshtein(name, "missing_column", max_distance)
        return F.when(
            is_unrecognised,
            F.struct(distance.alias("distance"), column_no.alias("column_no")),
        )

    best_match = F.array_min(
        F.filter(
            F.transform(_NAMES_COLUMN, build_candidate),
            lambda match: match.distance >= 0,
        )
    )
    return (
        with_column_names(extracts)
        .withColumn(
            "missing_column",
            F.explode(missing_names(contract.required, F.col(_NAMES_COLUMN))),
        )
        .withColumn("nearest", best_match)
        .select(
            "extract_id",
            "missing_column",
            "nearest.column_no",
            F.get("headers", "nearest.column_no").alias("header"),
            "nearest.distance",
        )
    )


def detect_schema_changes(extracts: DataFrame) -> DataFrame:
    """Return the extracts whose column set differs from the same hospital's previous extract."""
    order_columns = ["ingest_date", "received_at", "extract_id"]
    schema = F.sort_array(
        F.array_distinct(drop_placeholder_names(F.col(_NAMES_COLUMN)))
    ).alias("schema")
    schemas = with_column_names(extracts).select("hospital_id", *order_columns, schema)
    schema_history = with_previous(
        schemas, "hospital_id", order_columns, F.struct("extract_id", "schema")
    )
    current_schema = F.col("schema")
    previous_schema = F.col("previous.schema")
    return schema_history.filter(current_schema != previous_schema).select(
        "extract_id",
        "hospital_id",
        "ingest_date",
        F.col("previous.extract_id").alias("previous_extract_id"),
        F.array_except(current_schema, previous_schema).alias("added"),
        F.array_except(previous_schema, current_schema).alias("removed"),
    )
