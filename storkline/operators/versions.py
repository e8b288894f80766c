"""Deduplicate birth record versions, which arise when hospitals resend or correct a certificate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storkline.operators.conform import filter_in_range
from storkline.operators.skew import top_n_per_key
from storkline.register import CERTIFICATE, VERSION_ORDER


def filter_certified(rows: DataFrame) -> DataFrame:
    """Return the rows with a non-null certificate."""
    return rows.filter(F.col(CERTIFICATE).isNotNull())


def _birth_key(uncertified_by: str) -> list[Column]:
    return [
        F.col(CERTIFICATE),
        F.when(F.col(CERTIFICATE).isNull(), F.col(uncertified_by)),
    ]


def last_versions(
    rows: DataFrame, *within: str, uncertified_by: str = "row_id"
) -> DataFrame:
    """Return the latest version of each certificate, overall or per group of the `within` columns.

    Rows with a null certificate are keyed by `uncertified_by`, which retains them and avoids null-key skew.
    """
    return top_n_per_key(
        rows,
        [*_birth_key(uncertified_by), *within],
        [F.desc(name) for name in VERSION_ORDER],
    )


def first_versions(rows: DataFrame) -> DataFrame:
    """Return the earliest version of each certificate, plus all rows with a null certificate."""
    return top_n_per_key(rows, _birth_key("row_id"), VERSION_ORDER)


def current_births(raw: DataFrame) -> DataFrame:
    """Return one cleaned row per birth: filter to in-range rows, then keep each certificate's latest and all uncertified."""
    return last_versions(filter_in_range(raw))
