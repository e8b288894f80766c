"""Conform raw data to a contract's column names, values and types, and validate it."""

from collections import Counter
from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    FractionalType,
    StringType,
)

from storkline.contract import OK, Contract, violates_any_rule, first_failed_check
from storkline.errors import ContractViolation
from storkline.functions.names import PLACEHOLDER, column_name
from storkline.functions.numbers import (
    exact_integer,
    finite_or_null,
    resists_integer,
    to_integer,
)
from storkline.functions.text import clean_text
from storkline.register import BIRTHS


def normalise_headers(raw: DataFrame) -> DataFrame:
    """Normalise all column names. Raises if two non-placeholder names would collide.

    A column without a header, which Spark's CSV reader calls `_c<position>`, becomes a placeholder.
    """
    names = [
        column_name(None if header == f"_c{index}" else header, index)
        for index, header in enumerate(raw.columns)
    ]
    duplicates = [
        name
        for name, count in Counter(names).items()
        if count > 1 and not name.startswith(PLACEHOLDER)
    ]
    if duplicates:
        raise ContractViolation("duplicate_header", ", ".join(map(repr, duplicates)))
    return raw.toDF(*names)


@lru_cache(maxsize=1024)
def _conform_column(name: str, kind: DataType, contract: Contract) -> Column:
    """Build the expression that cleans one column. Cached because building it takes hundreds of JVM calls."""
    column = F.col(f"`{name}`")
    if name in contract.integers:
        if isinstance(kind, StringType):
            return to_integer(column)
        return (
            exact_integer(column)
            if isinstance(kind, FractionalType)
            else column.cast("bigint")
        )
    if isinstance(kind, StringType):
        return clean_text(column)
    if isinstance(kind, (FloatType, DoubleType)):
        column = finite_or_null(column)
    return column.cast("string") if name in contract.categoricals else column


def _conformed_columns(df: DataFrame, contract: Contract) -> list[Column]:
    fields = [field for field in df.schema if not field.name.startswith(PLACEHOLDER)]
    return [
        _conform_column(field.name, field.dataType, contract).alias(field.name)
        for field in fields
    ]


def _loses_fraction(df: DataFrame, contract: Contract) -> Column:
    """Check whether any integer column that arrived as a fractional type holds a non-integer value."""
    is_lossy = F.lit(False)
    for field in df.schema:
        if field.name in contract.integers and isinstance(
            field.dataType, FractionalType
        ):
            is_lossy |= resists_integer(F.col(field.name))
    return is_lossy


def conform(raw: DataFrame, contract: Contract = BIRTHS) -> DataFrame:
    """Clean a DataFrame in a single projection, without adding or dropping rows.

    Headers are normalised and placeholder columns are dropped. Null tokens, blanks, NaN and infinities
    become null, and strings are trimmed. The contract's integer columns, where present, are cast to bigint
    and its categorical columns to string; all others keep their type.
    """
    renamed = normalise_headers(raw)
    return renamed.select(*_conformed_columns(renamed, contract))


def filter_in_range(raw: DataFrame, contract: Contract = BIRTHS) -> DataFrame:
    """Return the conformed rows that violate none of the contract's range rules."""
    conformed = conform(raw, contract)
    return conformed.filter(~violates_any_rule(contract.ranges_on(conformed.columns)))


def check_contract(
    raw: DataFrame, contract: Contract = BIRTHS, by: Sequence[str] = ()
) -> DataFrame:
    """Count the violations of every rule in one pass, for the whole table or per group, and add a `verdict`.

    Missing required columns are detected from the schema and raise immediately.
    """
    renamed = normalise_headers(raw)
    contract.require(renamed.columns)
    rules = contract.ranges_on(renamed.columns)
    counts = [F.count("*").alias("row_count")]
    failures = {"fractional": F.bool_or("_fractional")}
    for rule in rules:
        counts.append(F.count(rule.column).alias(f"{rule.column}_checked"))
        counts.append(F.count_if(rule.broken()).alias(rule.violations))
        failures[rule.name] = F.count_if(rule.broken()) > 0
    return (
        renamed.select(
            *_conformed_columns(renamed, contract),
            _loses_fraction(renamed, contract).alias("_fractional"),
        )
        .groupBy(*by)
        .agg(
            *counts,
            F.count_if(violates_any_rule(rules)).alias("bad_rows"),
            first_failed_check(failures).alias("verdict"),
        )
    )


def enforce_contract(raw: DataFrame, contract: Contract = BIRTHS) -> DataFrame:
    """Return the conformed DataFrame, or raise `ContractViolation` with the first failed check."""
    report = check_contract(raw, contract).first()
    if report.verdict != OK:
        raise ContractViolation(report.verdict, str(report.asDict()))
    return conform(raw, contract)


def split_by_rules(
    raw: DataFrame, contract: Contract = BIRTHS
) -> tuple[DataFrame, DataFrame]:
    """Split the conformed rows into (valid, invalid). Invalid rows include their `broken_rules` and `raw` values."""
    renamed = normalise_headers(raw)
    contract.require(renamed.columns)
    rules = contract.ranges_on(renamed.columns)
    failures = {"fractional": F.col("_fractional")} | {
        rule.name: rule.broken() for rule in rules
    }
    broken_rules = F.array_compact(
        F.array(*[F.when(failed, name) for name, failed in failures.items()])
    )
    conformed = renamed.select(
        *_conformed_columns(renamed, contract),
        _loses_fraction(renamed, contract).alias("_fractional"),
        F.struct("*").alias("_raw"),
    )
    is_invalid = F.col("_fractional") | violates_any_rule(rules)
    invalid = conformed.filter(is_invalid).withColumns(
        {"broken_rules": broken_rules, "raw": F.col("_raw")}
    )
    return conformed.filter(~is_invalid).drop("_fractional", "_raw"), invalid.drop(
        "_fractional", "_raw"
    )
