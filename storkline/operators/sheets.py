"""Conform and validate many files at once, even when each file has a different schema.

The input is the row blocks from `storkline.sources.sheets`. Headers are treated as data, not schema: each
block resolves the contract columns against its own header row, so one Spark job handles any number of layouts.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storkline.contract import Contract, first_failed_check
from storkline.functions.names import missing_names, drop_placeholder_names
from storkline.functions.numbers import has_fraction, is_number, to_integer
from storkline.functions.text import clean_text, trim
from storkline.register import BIRTHS
from storkline.sources.sheets import file_columns

OTHER_COLUMNS = "other_columns"

# Cell types in an integer column, narrowest first. The maximum over all cells gives the column's type.
_WHOLE, _FRACTION, _TEXT = 0, 1, 2


def _infer_cell_type(cell: Column) -> Column:
    text = trim(cell)
    return (
        F.when(cell.rlike(r"\A[0-9]++(?:[.]0)?\z") | clean_text(cell).isNull(), _WHOLE)
        .when(~is_number(text), _TEXT)
        .when(has_fraction(text), _FRACTION)
        .otherwise(_WHOLE)
    )


def _occurs_once(name: Column | str, names: Column) -> Column:
    return F.array_size(names) - F.array_size(F.array_remove(names, name)) == 1


def sheet_cells(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per non-null data cell, with its raw value, position and column header."""
    file_cols = file_columns(blocks)
    rows = blocks.select(
        *file_cols,
        "headers",
        "first_row_no",
        F.posexplode("rows").alias("offset", "cells"),
    )
    return (
        rows.select("*", F.posexplode("cells").alias("column_no", "cell_text"))
        .filter(F.col("cell_text").isNotNull())
        .select(
            *file_cols,
            (F.col("first_row_no") + F.col("offset")).alias("row_no"),
            "column_no",
            F.get("headers", "column_no").alias("header"),
            "cell_text",
        )
    )


def repair_headers(blocks: DataFrame, contract: Contract = BIRTHS) -> DataFrame:
    """Rename headers that unambiguously fuzzy-match a contract column, and list them in `repaired_columns`.

    A header is renamed if it is closer to that column than to any other by Levenshtein distance, needs at
    most one edit per four characters of the column name, and is the only match for that column in its file.
    """

    def rank_candidates(name: Column) -> Column:
        def score_candidate(column: Column) -> Column:
            return F.struct(
                F.levenshtein(name, column).alias("edits"), column.alias("column")
            )

        candidates = F.when(name.isin(*contract.columns), F.array(name)).otherwise(
            F.lit(list(contract.columns))
        )
        return F.sort_array(F.transform(candidates, score_candidate))

    def get_best_match(ranked: Column) -> Column:
        best, runner_up = ranked[0], F.get(ranked, 1)
        return F.when(
            (4 * best.edits <= F.length(best.column))
            & ~best.edits.eqNullSafe(runner_up.edits),
            best.column,
        )

    def get_replacement(name: Column, matched_name: Column) -> Column:
        return F.when(
            (matched_name != name) & _occurs_once(matched_name, F.col("_meant")),
            matched_name,
        )

    return (
        blocks.withColumn(
            "_meant",
            F.transform(F.transform("header_names", rank_candidates), get_best_match),
        )
        .withColumn("_repairs", F.zip_with("header_names", "_meant", get_replacement))
        .withColumn("header_names", F.zip_with("_repairs", "header_names", F.ifnull))
        .withColumn(
            "repaired_columns", F.coalesce(F.array_compact("_repairs"), F.array())
        )
        .drop("_meant", "_repairs")
    )


@cache
def _conformed_cells(contract: Contract) -> list[Column]:
    """Build the expressions that conform a row's `_cells`. Cached because this takes thousands of JVM calls."""
    cells = {
        name: F.get("_cells", F.get("_at", index))
        for index, name in enumerate(contract.columns)
    }
    values = [
        (to_integer if name in contract.integers else clean_text)(raw).alias(name)
        for name, raw in cells.items()
    ]
    other_values = F.transform(
        F.transform("_others_at", lambda position: F.get("_cells", position)),
        clean_text,
    )
    integer_cells = F.array(*[cells[name] for name in contract.integers]).cast(
        "array<string>"
    )
    return [
        *values,
        F.map_from_arrays("_others", other_values).alias(OTHER_COLUMNS),
        F.transform(integer_cells, _infer_cell_type).alias("_kinds"),
    ]


def conform_sheets(blocks: DataFrame, contract: Contract = BIRTHS) -> DataFrame:
    """Return the cleaned data rows of all files, with the per-file metadata that `sheet_verdicts` needs.

    A file with no data rows produces one row with a null `row_no`. Use `data_rows` to get the publishable data.
    """
    names = F.col("header_names")
    contract_cols = F.lit(list(contract.columns))
    row_no = F.col("first_row_no") + F.col("_offset")

    def find_positions(target_names: Column) -> Column:
        return F.transform(
            target_names, lambda name: F.array_position(names, name).cast("int") - 1
        )

    return (
        blocks.withColumn(
            "_others", F.array_except(drop_placeholder_names(names), contract_cols)
        )
        .withColumns(
            {
                "_at": find_positions(contract_cols),
                "_others_at": find_positions(F.col("_others")),
            }
        )
        .select("*", F.posexplode_outer("rows").alias("_offset", "_cells"))
        .select(
            *file_columns(blocks),
            row_no.alias("row_no"),
            *_conformed_cells(contract),
            F.col("problem").alias("_problem"),
            F.when(
                F.coalesce(row_no, F.lit(1)) == 1, drop_placeholder_names(names)
            ).alias("_names"),
        )
    )


def data_rows(conformed: DataFrame) -> DataFrame:
    """Return the data rows: file-level columns, `row_no`, contract columns and a map of other retained columns."""
    return conformed.filter(F.col("row_no").isNotNull()).drop(
        "_problem", "_names", "_kinds"
    )


def sheet_verdicts(conformed: DataFrame, contract: Contract = BIRTHS) -> DataFrame:
    """Return one row per file with its verdict (the first failed check, or 'ok') and the supporting counts.

    An integer column that contains only numbers is treated as numeric, and a fractional value in it rejects
    the file. If the column also contains non-numeric text, fractional values are just truncated.
    """
    file_cols = conformed.columns[: conformed.columns.index("row_no")]
    has_fractional_column = F.lit(False)
    for index in range(len(contract.integers)):
        has_fractional_column |= F.max(F.col("_kinds")[index]) == _FRACTION
    file_stats = conformed.groupBy(*file_cols).agg(
        F.max("_problem").alias("problem"),
        F.first("_names", ignorenulls=True).alias("column_names"),
        F.count("row_no").alias("row_count"),
        has_fractional_column.alias("fractional"),
        *[F.count_if(rule.broken()).alias(rule.violations) for rule in contract.ranges],
    )

    names = F.col("column_names")
    missing = missing_names(contract.required, names)
    failure_conditions = {
        "unreadable": names.isNull(),
        "duplicate_header": F.array_size(F.array_distinct(names)) < F.array_size(names),
        "fractional": F.col("fractional"),
        "missing_columns": F.array_size(missing) > 0,
    } | {rule.name: F.col(rule.violations) > 0 for rule in contract.ranges}
    return file_stats.select(
        *file_cols,
        first_failed_check(failure_conditions).alias("verdict"),
        F.when(names.isNotNull(), F.col("row_count")).alias("row_count"),
        F.array_size(names).alias("column_count"),
        "column_names",
        missing.alias("missing_columns"),
        *[
            F.when(_occurs_once(rule.column, names), F.col(rule.violations)).alias(
                rule.violations
            )
            for rule in contract.ranges
        ],
        "problem",
    )
