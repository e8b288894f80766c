"""Parsing for ingest dates and mixed-format birth dates."""

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from storkline.functions.text import blank_to_null

_ISO_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_BIRTH_YEAR_PATTERN = "(?:19|20)[0-9]{2}"
_DAY_FIRST_PATTERN = rf"\A([0-9][0-9]?)/([0-9][0-9]?)/({_BIRTH_YEAR_PATTERN})\z"
_EXCEL_EPOCH = date(1899, 12, 30)
_BIRTH_DATE_SERIAL_RANGE = (
    (date(1900, 1, 1) - _EXCEL_EPOCH).days,
    (date(2099, 12, 31) - _EXCEL_EPOCH).days,
)


def resolve_ingest_date(parameter: date | str | None) -> date:
    """Parse a job's date parameter as a valid yyyy-MM-dd date, defaulting to today if missing or blank."""
    text = str(parameter or "").strip()
    if text and not re.fullmatch(_ISO_DATE_PATTERN, text):
        raise ValueError(f"the ingest date must be written yyyy-MM-dd, not {text!r}")
    return date.fromisoformat(text) if text else date.today()


def parse_iso_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null if invalid."""
    return F.when(text.rlike(rf"\A{_ISO_DATE_PATTERN}\z"), text.try_cast("date"))


def run_date(parameter: Column, requested_at: Column) -> Column:
    """Parse a request's ingest date parameter, returning the request date if blank and null if invalid."""
    trimmed = blank_to_null(parameter)
    return F.when(trimmed.isNull(), requested_at.cast("date")).otherwise(
        parse_iso_date(trimmed)
    )


def birth_date(text: Column) -> Column:
    """Parse a cleaned string as a date, returning null if invalid or outside the years 1900 to 2099.

    Accepts yyyy-MM-dd (optionally followed by a space and any suffix), d/M/yyyy and five-digit Excel serial dates.
    """
    is_iso_format = text.rlike(
        rf"\A{_BIRTH_YEAR_PATTERN}-[0-9][0-9]-[0-9][0-9](?: |\z)"
    )
    serial = text.try_cast("int")
    from_serial = F.when(
        serial.between(*_BIRTH_DATE_SERIAL_RANGE),
        F.date_add(F.lit(_EXCEL_EPOCH), serial),
    )
    return (
        F.when(is_iso_format, F.substring(text, 1, 10).try_cast("date"))
        .when(
            text.rlike(_DAY_FIRST_PATTERN),
            F.regexp_replace(text, _DAY_FIRST_PATTERN, "$3-$2-$1").try_cast("date"),
        )
        .when(text.rlike(r"\A[0-9]{5}\z"), from_serial)
    )
