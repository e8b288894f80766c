"""Audit the effects of cleaning and type casting on raw cell values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storkline.functions.dates import birth_date
from storkline.functions.names import is_placeholder, raw_label
from storkline.functions.numbers import (
    exact_integer,
    has_fraction,
    is_number,
    resists_integer,
    to_integer,
)
from storkline.functions.text import clean_text, is_null_token, trim
from storkline.operators.conform import conform
from storkline.operators.skew import join_summary
from storkline.register import BIRTHS, TEXT_COLUMNS
from storkline.sources.sheets import file_columns

CELL_CLASSES = ("already_null", "null_token", "blank", "trimmed", "unchanged")

# Strings that spreadsheet readers parse as booleans.
BOOLEAN_TOKENS = ("true", "True", "TRUE", "false", "False", "FALSE")


def normalise_labels(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Normalise case, accents, whitespace and punctuation in the given raw columns."""
    return raw_df.withColumns({name: raw_label(F.col(name)) for name in columns})


def _classify_cell(cell: Column) -> Column:
    class_index = CELL_CLASSES.index
    return (
        F.when(cell.isNull(), class_index("already_null"))
        .when(is_null_token(cell), class_index("null_token"))
        .when(trim(cell) == cell, class_index("unchanged"))
        .when(trim(cell) == "", class_index("blank"))
        .otherwise(class_index("trimmed"))
    )


def count_cleaning_effects(
    raw_df: DataFrame, columns: Sequence[str] = TEXT_COLUMNS
) -> DataFrame:
    """Return the cell count for each of CELL_CLASSES and the fill rate after cleaning, per hospital and column."""
    cells = raw_df.unpivot("hospital_id", list(columns), "column_name", "cell")
    counts = [
        F.count_if(F.col("class") == index).alias(name)
        for index, name in enumerate(CELL_CLASSES)
    ]
    fill_rate = (F.col("trimmed") + F.col("unchanged")) / sum(map(F.col, CELL_CLASSES))
    return (
        cells.withColumn("class", _classify_cell(F.col("cell")))
        .groupBy("hospital_id", "column_name")
        .agg(*counts)
        .withColumn("filled_share", fill_rate)
    )


def count_null_tokens(
    raw_df: DataFrame, columns: Sequence[str] = TEXT_COLUMNS
) -> DataFrame:
    """Count exact matches (`nulled`) and whitespace-padded matches (`kept_as_text`) per column and null token."""
    cell, token = F.col("cell"), F.col("token")
    return (
        raw_df.unpivot([], list(columns), "column_name", "cell")
        .withColumn("token", trim(cell))
        .filter(is_null_token(token) & (token != ""))
        .groupBy("column_name", token)
        .agg(
            F.count_if(cell == token).alias("nulled"),
            F.count_if(cell != token).alias("kept_as_text"),
        )
    )


def find_populated_placeholders(blocks: DataFrame) -> DataFrame:
    """Find placeholder columns with values that silver drops. A fully populated one is likely missing its header."""
    file_keys = file_columns(blocks)
    width = F.array_max(F.transform("rows", F.array_size))
    name = F.get("header_names", "column_no")
    cleaned_values = F.transform(
        "rows", lambda cells: clean_text(F.get(cells, "column_no"))
    )
    return (
        blocks.withColumn("column_no", F.explode(F.sequence(F.lit(0), width)))
        .filter(name.isNull() | is_placeholder(name))
        .groupBy(*file_keys, "column_no", F.get("headers", "column_no").alias("header"))
        .agg(
            F.sum(F.array_size(F.array_compact(cleaned_values))).alias("dropped_cells")
        )
        .filter("dropped_cells > 0")
    )


def find_lossy_integer_casts(
    raw_df: DataFrame, columns: Sequence[str] = BIRTHS.integers
) -> DataFrame:
    """Return the distinct strings that a lenient integer cast nulls or truncates, with their row counts."""
    text = F.col("cell_text")
    converted = to_integer(text)
    outcome = (
        F.when(~is_number(text), "not_a_number")
        .when(converted.isNull(), "too_large")
        .when(has_fraction(text), "truncated")
    )
    return (
        raw_df.unpivot("row_id", list(columns), "column_name", "cell")
        .filter(~F.col("cell").rlike(r"\A[0-9]{1,18}\z"))
        .groupBy("column_name", clean_text(F.col("cell")).alias("cell_text"))
        .agg(F.count("*").alias("row_count"), F.min("row_id").alias("first_row_id"))
        .withColumns({"outcome": outcome, "converted": converted})
        .dropna(subset=["cell_text", "outcome"])
        .select(
            "column_name",
            "cell_text",
            "outcome",
            "converted",
            "row_count",
            "first_row_id",
        )
    )


def cast_integers_losslessly(
    df: DataFrame, columns: Sequence[str], batch_key: str = "extract_id"
) -> DataFrame:
    """Cast floating-point columns to bigint, but only in batches where every cast is lossless.

    Adds `offending_cells` and `accepted` for each batch. In a rejected batch the columns are null on every row.
    """
    violation_count = sum(resists_integer(F.col(name)).cast("int") for name in columns)
    rejected = (
        df.filter(violation_count > 0)
        .groupBy(batch_key)
        .agg(F.sum(violation_count).alias("offending_cells"))
    )
    is_accepted = F.col("offending_cells") == 0
    cast_columns = {
        name: F.when(is_accepted, exact_integer(F.col(name))) for name in columns
    }
    joined_df = join_summary(df, rejected, batch_key).fillna({"offending_cells": 0})
    return joined_df.withColumns({"accepted": is_accepted} | cast_columns)


def check_birth_dates(raw_df: DataFrame) -> DataFrame:
    """Return each row's parsed birth date, its `status`, and whether the year and reporting period match it."""
    date_text = F.col("fecha_nacimiento")
    parsed_date = F.col("birth_date")
    status = (
        F.when(date_text.isNull(), "missing")
        .when(parsed_date.isNull(), "unparsable")
        .when(parsed_date > F.col("ingest_date"), "future")
        .otherwise("ok")
    )
    return (
        conform(raw_df)
        .withColumn("birth_date", birth_date(date_text))
        .select(
            "row_id",
            parsed_date,
            status.alias("status"),
            (F.col("ano") == F.year(parsed_date)).alias("year_agrees"),
            (F.col("periodo_de_reporte") == F.month(parsed_date)).alias(
                "period_agrees"
            ),
        )
    )


def infer_types(blocks: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each non-placeholder column in each readable file.

    Type checks run within each block, so only a few flags per block and column are shuffled.
    """
    file_keys = file_columns(blocks)
    type_checks = {
        "bigint": lambda text: text.rlike(r"\A[+-]?[0-9]+\z")
        & text.try_cast("bigint").isNotNull(),
        "double": is_number,
        "boolean": lambda text: text.isin(*BOOLEAN_TOKENS),
    }
    cleaned_values = F.array_compact(
        F.transform("rows", lambda cells: clean_text(F.get(cells, "column_no")))
    )
    non_null_count = F.sum(F.array_size("texts"))
    inferred_type = F.when(non_null_count == 0, "empty")
    for type_name, predicate in type_checks.items():
        inferred_type = inferred_type.when(
            F.bool_and(F.forall("texts", predicate)), type_name
        )
    columns = F.posexplode("header_names").alias("column_no", "column_name")
    return (
        blocks.select(*file_keys, "rows", columns)
        .filter(~is_placeholder(F.col("column_name")))
        .withColumn("texts", cleaned_values)
        .groupBy(*file_keys, "column_no", "column_name")
        .agg(
            non_null_count.alias("filled"),
            inferred_type.otherwise("string").alias("inferred_type"),
        )
    )
